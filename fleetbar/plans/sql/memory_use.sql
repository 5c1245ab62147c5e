-- Memory total, used, free (GiB) and percent used per meminfo capture, with its band.
WITH lines AS (
{meminfo_lines}
), t AS (
  SELECT capture_id, host_id, ts,
         coalesce(sum(kb) FILTER (WHERE key = 'MemTotal'), 0) AS total,
         coalesce(sum(kb) FILTER (WHERE key IN ('MemFree', 'Buffers', 'Cached')), 0) AS free
  FROM lines GROUP BY ALL
), p AS (
  SELECT *, CASE WHEN total > 0 THEN (total - free) / total * 100 ELSE 0.0 END AS pct FROM t
)
SELECT capture_id, host_id, ts, total / 1048576.0 AS total_gib, (total - free) / 1048576.0 AS used_gib,
       free / 1048576.0 AS free_gib, pct,
       CASE WHEN pct > 90 THEN 3 WHEN pct > 80 THEN 2 WHEN pct > 70 THEN 1 ELSE 0 END AS band
FROM p
