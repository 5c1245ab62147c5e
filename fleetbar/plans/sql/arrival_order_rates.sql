-- Rates over samples taken in arrival order, each accepted only when newer than every earlier arrival of its key.
WITH c AS (
  SELECT k.*, r.recv FROM ({interface_counters}) k
  JOIN (SELECT DISTINCT capture_id, received_at AS recv FROM captures) r USING (capture_id)
), a AS (
  SELECT *, max(ts) OVER (PARTITION BY host_id, iface ORDER BY recv, capture_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM c
), acc AS (
  SELECT * FROM a WHERE newest_before IS NULL OR ts > newest_before
), s AS (
  SELECT *, lag(ts) OVER w AS pts, lag(rx_bytes) OVER w AS prx, lag(tx_bytes) OVER w AS ptx
  FROM acc WINDOW w AS (PARTITION BY host_id, iface ORDER BY recv, capture_id)
), p AS (
  SELECT capture_id, host_id, iface, ts, (epoch_us(ts) - epoch_us(pts)) / 1e6 AS elapsed_s,
         rx_bytes - prx AS drx, tx_bytes - ptx AS dtx
  FROM s WHERE pts IS NOT NULL AND rx_bytes >= prx AND tx_bytes >= ptx
)
SELECT capture_id, host_id, iface, ts, elapsed_s, drx / 1048576.0 / elapsed_s AS rx_rate,
       dtx / 1048576.0 / elapsed_s AS tx_rate, drx / 1048576.0 / elapsed_s + dtx / 1048576.0 / elapsed_s AS total_rate
FROM p
