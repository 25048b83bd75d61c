WITH silver AS (SELECT * FROM {{bronze_to_silver}} WHERE table_name <> 'ml_features')
SELECT 'bronze' AS layer, count(*) AS rows_in, count(*) AS rows_out, 300 AS target_seconds
FROM {{bronze_messages}}
UNION ALL
SELECT 'silver', sum(rows_in)::BIGINT, sum(rows_out)::BIGINT, 1800 FROM silver
UNION ALL
SELECT
    'gold',
    (SELECT sum(rows_out)::BIGINT FROM silver WHERE table_name IN ('readings', 'stations')),
    sum(row_count)::BIGINT,
    3600
FROM {{incremental_layer_updates}}
WHERE object_kind = 'TABLE'
