SELECT
    river_name,
    count(*) AS reading_count,
    sum(under_warning)::BIGINT AS warned_count,
    CASE WHEN min(water_level) < max(water_level) AND min(under_warning) < max(under_warning)
        THEN corr(water_level, under_warning)
    END AS correlation
FROM {{warning_labelled_readings}}
WHERE river_name <> ''
GROUP BY river_name
