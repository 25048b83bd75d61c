SELECT
    strftime(full_date, '%Y%m%d')::INT AS time_key,
    full_date,
    year(full_date)::INT AS year,
    month(full_date)::INT AS month,
    day(full_date)::INT AS day,
    quarter(full_date)::INT AS quarter,
    monthname(full_date) AS month_name,
    dayname(full_date) AS day_name,
    dayname(full_date) IN ('Saturday', 'Sunday') AS is_weekend,
    CASE
        WHEN month(full_date) IN (12, 1, 2) THEN 'Winter'
        WHEN month(full_date) IN (3, 4, 5) THEN 'Spring'
        WHEN month(full_date) IN (6, 7, 8) THEN 'Summer'
        ELSE 'Autumn'
    END AS season
FROM (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT reading_datetime::DATE AS day FROM {{valid_readings}})
)
