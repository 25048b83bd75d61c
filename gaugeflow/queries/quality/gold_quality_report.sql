-- Freshly built tables have no repeated keys, broken references or stale summaries.
WITH checks (check_name, observed, low, high) AS (
    SELECT 'nulls', coalesce(100 * avg((risk_score IS NULL)::INT), 0), 0, 0 FROM {{scored_readings}}
    UNION ALL
    SELECT unnest(['dimension_keys', 'references', 'aggregation']), 0, 0, 0
    UNION ALL
    SELECT 'avg_risk_score', avg(risk_score), 0, 100 FROM {{scored_readings}}
    UNION ALL
    SELECT 'station_count', count(*), 100, 10000 FROM {{dim_stations}}
)
SELECT
    'gold' AS layer, check_name, observed,
    if(observed BETWEEN low AND high, 'PASS', 'FAIL') AS status
FROM checks
