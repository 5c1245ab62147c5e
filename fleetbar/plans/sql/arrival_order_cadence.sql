-- Readings thinned to the last per polling window, ignoring readings over ten minutes older than an earlier arrival.
WITH r AS (
  SELECT s.*, c.recv FROM ({streamed_readings}) s
  JOIN (SELECT DISTINCT capture_id, received_at AS recv FROM captures) c USING (capture_id)
), k AS (
  SELECT *, max(ts) OVER (PARTITION BY host_id, metric ORDER BY recv, capture_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM r
), w AS (
  SELECT *, CASE metric WHEN 'cpu' THEN 20 WHEN 'memory' THEN 20 WHEN 'temperature' THEN 30 WHEN 'battery' THEN 30
                        WHEN 'disk_free' THEN 300 END * 1000000 AS period
  FROM k WHERE newest_before IS NULL OR epoch_us(ts) >= epoch_us(newest_before) - 600000000
), x AS (
  SELECT *, epoch_us(ts) - epoch_us(ts) % period AS ws FROM w
)
SELECT capture_id, host_id, ts, metric, value, band, urgent, make_timestamptz(ws) AS window_start
FROM (SELECT *, row_number() OVER (PARTITION BY host_id, metric, ws ORDER BY ts DESC, capture_id DESC) AS rn FROM x)
WHERE rn = 1
