-- Per host, metric and UTC hour: count, lowest, mean and highest value, urgent readings.
SELECT host_id, metric, date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS readings,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
       count(*) FILTER (WHERE urgent) AS urgent_readings
FROM ({health_readings}) GROUP BY ALL
