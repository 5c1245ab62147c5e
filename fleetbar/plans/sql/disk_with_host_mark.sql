-- Free root-disk space per df capture against the host's low-space mark in force.
WITH g AS (
{gauge_values}
), s AS (
{settings_at_capture}
)
SELECT g.capture_id, g.host_id, g.ts, 100 - g.value AS free_pct, g.detail AS avail, coalesce(s.warn, 10.0) AS low_mark,
       CASE WHEN 100 - g.value < coalesce(s.warn, 10.0) THEN 0 ELSE 1 END AS band
FROM g JOIN s USING (capture_id) WHERE g.metric = 'disk_used'
