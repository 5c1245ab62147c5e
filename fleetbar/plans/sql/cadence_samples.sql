-- One reading per host, metric and polling period: the last of each window.
WITH r AS (
{health_readings}
), p AS (
  SELECT *, CASE metric WHEN 'net_rx' THEN 3 WHEN 'net_tx' THEN 3 WHEN 'cpu' THEN 20 WHEN 'memory' THEN 20
                        WHEN 'temperature' THEN 30 WHEN 'battery' THEN 30 WHEN 'disk_free' THEN 300 END * 1000000 AS period
  FROM r
), w AS (
  SELECT *, epoch_us(ts) - epoch_us(ts) % period AS ws FROM p WHERE period IS NOT NULL
)
SELECT capture_id, host_id, ts, metric, value, band, urgent, make_timestamptz(ws) AS window_start
FROM (SELECT *, row_number() OVER (PARTITION BY host_id, metric, ws ORDER BY ts DESC, capture_id DESC) AS rn FROM w)
WHERE rn = 1
