-- The model evaluation, without the values of the trained models.
SELECT
    'level_forecast' AS model_name,
    unnest(['rmse', 'mae']) AS metric,
    count(*) AS test_rows,
    unnest([sqrt(avg((next_level - water_level) ** 2)), avg(abs(next_level - water_level))])
        AS baseline_value
FROM {{forecast_test_rows}}
UNION ALL
SELECT
    'flood_risk_classifier',
    unnest(['true_positives', 'false_positives', 'false_negatives', 'true_negatives']),
    count(*),
    unnest([
        count(*) FILTER (is_high_risk = 1 AND under_warning = 1),
        count(*) FILTER (is_high_risk = 1 AND under_warning = 0),
        count(*) FILTER (is_high_risk = 0 AND under_warning = 1),
        count(*) FILTER (is_high_risk = 0 AND under_warning = 0)
    ])
FROM {{classifier_test_rows}}
JOIN {{scored_readings}} USING (station_key, reading_datetime)
