-- Mean and greatest drain in percent per hour over consecutive discharging reports.
WITH b AS (
  SELECT * FROM ({battery_reports}) WHERE value IS NOT NULL
), s AS (
  SELECT *, lag(ts) OVER w AS pts, lag(value) OVER w AS pv, lag(state) OVER w AS pst
  FROM b WINDOW w AS (PARTITION BY host_id ORDER BY ts, capture_id)
), p AS (
  SELECT host_id, (pv - value) / ((epoch_us(ts) - epoch_us(pts)) / 3600e6) AS drain
  FROM s WHERE pts IS NOT NULL AND state = 'discharging' AND pst = 'discharging' AND ts <> pts
)
SELECT host_id, count(*) AS pairs, avg(drain) AS mean_drain_per_hour, max(drain) AS max_drain_per_hour FROM p GROUP BY host_id
