-- Daily health summary per host.
WITH r AS (
{health_readings}
)
SELECT host_id, CAST(timezone('UTC', ts) AS DATE) AS day,
  max(value) FILTER (WHERE metric = 'cpu') AS max_cpu, avg(value) FILTER (WHERE metric = 'memory') AS mean_memory,
  max(value) FILTER (WHERE metric = 'temperature') AS max_temperature,
  min(value) FILTER (WHERE metric = 'disk_free') AS min_disk_free,
  count(*) FILTER (WHERE urgent) AS urgent_readings, count(*) AS readings
FROM r GROUP BY ALL
