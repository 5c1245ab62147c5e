-- Samples, backward counter jumps and the last of them per host and interface.
WITH counters AS (
{interface_counters}
), seq AS (
  SELECT *, lag(rx_bytes) OVER w AS prx, lag(tx_bytes) OVER w AS ptx
  FROM counters WINDOW w AS (PARTITION BY host_id, iface ORDER BY ts, capture_id)
)
SELECT host_id, iface, count(*) AS samples,
       count(*) FILTER (WHERE rx_bytes < prx OR tx_bytes < ptx) AS resets,
       max(ts) FILTER (WHERE rx_bytes < prx OR tx_bytes < ptx) AS last_reset_at
FROM seq GROUP BY host_id, iface
