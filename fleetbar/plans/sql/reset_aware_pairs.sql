-- Consecutive counter samples per host and interface that count: no reset, some time elapsed.
WITH counters AS (
{interface_counters}
), seq AS (
  SELECT *, lag(ts) OVER w AS pts, lag(rx_bytes) OVER w AS prx, lag(tx_bytes) OVER w AS ptx
  FROM counters WINDOW w AS (PARTITION BY host_id, iface ORDER BY ts, capture_id)
)
SELECT capture_id, host_id, iface, ts, (epoch_us(ts) - epoch_us(pts)) / 1e6 AS elapsed_s,
       rx_bytes - prx AS drx, tx_bytes - ptx AS dtx
FROM seq WHERE pts IS NOT NULL AND rx_bytes >= prx AND tx_bytes >= ptx AND ts > pts
