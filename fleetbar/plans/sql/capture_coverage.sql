-- Per host and probe: captures, null bodies, quarantined captures, first and last poll.
WITH q AS (
{quarantined_records}
), c AS (
  SELECT DISTINCT capture_id, host_id, probe, ts, body IS NULL AS nb FROM captures
)
SELECT c.host_id, c.probe, count(*) AS captures, count(*) FILTER (WHERE c.nb) AS null_bodies,
  CASE WHEN c.probe IN ('net_dev', 'meminfo', 'mpstat', 'sensors', 'df', 'acpi', 'upower', 'sysfs')
       THEN count(q.record_id) END AS rejected,
  min(c.ts) AS first_ts, max(c.ts) AS last_ts
FROM c LEFT JOIN (SELECT record_id FROM q WHERE source = 'captures') q ON q.record_id = c.capture_id
GROUP BY c.host_id, c.probe
