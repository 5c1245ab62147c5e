-- Hosts per kind, metric and band on the current board.
WITH b AS (
{host_status_board}
), j AS (
  SELECT h.kind, b.* FROM b LEFT JOIN hosts h USING (host_id)
), s AS (
  SELECT kind, 'cpu' AS metric, cpu_band AS band FROM j
  UNION ALL SELECT kind, 'temperature', temperature_band FROM j
  UNION ALL SELECT kind, 'disk_free', disk_free_band FROM j
  UNION ALL SELECT kind, 'memory', memory_band FROM j
  UNION ALL SELECT kind, 'battery', battery_band FROM j
)
SELECT kind, metric, band, count(*) AS hosts FROM s WHERE band IS NOT NULL GROUP BY ALL
