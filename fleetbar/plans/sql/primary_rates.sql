-- Reset-aware MB/s on each host's primary interface.
WITH counters AS (
{primary_interface_counters}
), seq AS (
  SELECT *, lag(ts) OVER w AS pts, lag(rx_bytes) OVER w AS prx, lag(tx_bytes) OVER w AS ptx
  FROM counters WINDOW w AS (PARTITION BY host_id, iface ORDER BY ts, capture_id)
), pairs AS (
  SELECT capture_id, host_id, iface, ts, (epoch_us(ts) - epoch_us(pts)) / 1e6 AS elapsed_s,
         rx_bytes - prx AS drx, tx_bytes - ptx AS dtx
  FROM seq WHERE pts IS NOT NULL AND rx_bytes >= prx AND tx_bytes >= ptx AND ts > pts
)
SELECT capture_id, host_id, iface, ts, elapsed_s, drx, dtx,
       drx / 1048576.0 / elapsed_s AS rx_rate, dtx / 1048576.0 / elapsed_s AS tx_rate
FROM pairs
