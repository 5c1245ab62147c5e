-- Delay from poll to arrival per probe: extremes, lower median and late share.
WITH d AS (
  SELECT DISTINCT capture_id, probe, epoch_us(received_at) - epoch_us(ts) AS us FROM captures
), r AS (
  SELECT probe, us, row_number() OVER (PARTITION BY probe ORDER BY us) AS pos, count(*) OVER (PARTITION BY probe) AS n FROM d
)
SELECT probe, count(*) AS captures, min(us) / 1e6 AS min_delay_s, max(us) / 1e6 AS max_delay_s,
       max(us) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) / 1e6 AS median_delay_s,
       count(*) FILTER (WHERE us > 300000000) / count(*) AS late_share
FROM r GROUP BY probe
