-- Captures more than five minutes late, and whether newer data of the host had arrived before.
WITH d AS (
  SELECT DISTINCT capture_id, host_id, probe, ts, received_at FROM captures
), w AS (
  SELECT *, max(ts) OVER (PARTITION BY host_id ORDER BY received_at, capture_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM d
)
SELECT capture_id, host_id, probe, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_s,
       coalesce(newest_before > ts, false) AS out_of_order
FROM w WHERE epoch_us(received_at) - epoch_us(ts) > 300000000
