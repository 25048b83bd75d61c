-- Every delay of each topic and month in order, which bounds the estimated percentiles.
SELECT
    kafka_topic, year(kafka_timestamp) AS year, month(kafka_timestamp) AS month,
    list_sort(list((epoch_us(kafka_timestamp) - epoch_us(reading_datetime)) / 1e6)) AS delays
FROM {{typed_readings}}
WHERE reading_datetime IS NOT NULL
GROUP BY ALL
