-- CPU use per mpstat capture judged by the host's thresholds in force.
WITH g AS (
{gauge_values}
), s AS (
{settings_at_capture}
), v AS (
  SELECT g.capture_id, g.host_id, g.ts, 100 - g.value AS value, coalesce(s.warn, 50.0) AS warn, coalesce(s.crit, 80.0) AS crit
  FROM g JOIN s USING (capture_id) WHERE g.metric = 'cpu_idle'
), b AS (
  SELECT *, CASE WHEN value >= crit THEN 2 WHEN value >= warn THEN 1 ELSE 0 END AS band FROM v
)
SELECT capture_id, host_id, ts, value, warn, crit, band, band = 2 AS urgent FROM b
