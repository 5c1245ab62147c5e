-- Memory or swap use per meminfo capture, as the host's memory setting in force asks.
WITH lines AS (
{meminfo_lines}
), s AS (
{settings_at_capture}
), t AS (
  SELECT l.capture_id, l.host_id, l.ts, CASE WHEN any_value(s.instance) = 'swap' THEN 'swap' ELSE 'mem' END AS kind,
    coalesce(sum(kb) FILTER (WHERE key = 'MemTotal'), 0) AS mt,
    coalesce(sum(kb) FILTER (WHERE key IN ('MemFree', 'Buffers', 'Cached')), 0) AS mf,
    coalesce(sum(kb) FILTER (WHERE key = 'SwapTotal'), 0) AS st,
    coalesce(sum(kb) FILTER (WHERE key = 'SwapFree'), 0) AS sf
  FROM lines l JOIN s USING (capture_id) GROUP BY l.capture_id, l.host_id, l.ts
), p AS (
  SELECT capture_id, host_id, ts, kind, CASE kind WHEN 'swap' THEN st ELSE mt END AS total,
         CASE kind WHEN 'swap' THEN sf ELSE mf END AS free FROM t
), q AS (
  SELECT *, CASE WHEN total > 0 THEN (total - free) / total * 100 ELSE 0.0 END AS pct FROM p
)
SELECT capture_id, host_id, ts, kind, total / 1048576.0 AS total_gib, (total - free) / 1048576.0 AS used_gib, pct,
       CASE WHEN pct > 90 THEN 3 WHEN pct > 80 THEN 2 WHEN pct > 70 THEN 1 ELSE 0 END AS band
FROM q
