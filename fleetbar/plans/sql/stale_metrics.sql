-- Board metrics whose latest reading lags the host's latest report by over three polling periods.
WITH r AS (
{health_readings}
), l AS (
  SELECT host_id, metric, max(ts) AS last_ts FROM r
  WHERE metric IN ('cpu', 'temperature', 'disk_free', 'memory', 'battery') GROUP BY ALL
), h AS (
  SELECT *, max(last_ts) OVER (PARTITION BY host_id) AS host_last_ts FROM l
)
SELECT host_id, metric, last_ts, host_last_ts,
  epoch_us(last_ts) < epoch_us(host_last_ts) - 3 * 1000000 *
    CASE metric WHEN 'cpu' THEN 20 WHEN 'memory' THEN 20 WHEN 'temperature' THEN 30 WHEN 'battery' THEN 30 ELSE 300 END AS stale
FROM h
