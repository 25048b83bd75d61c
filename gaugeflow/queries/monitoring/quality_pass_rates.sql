SELECT
    layer, table_name,
    timezone('UTC', check_timestamp)::DATE AS check_date,
    count(*) AS check_count,
    count(*) FILTER (check_status = 'PASS') AS passed_count,
    100 * passed_count / check_count AS pass_percentage,
    100 * passed_count > 99 * check_count AS meets_target
FROM check_log
GROUP BY layer, table_name, check_date
