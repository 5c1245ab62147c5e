-- Maximal runs of consecutive urgent readings per host and metric.
WITH r AS (
{health_readings}
), s AS (
  SELECT *, sum(CASE WHEN urgent THEN 0 ELSE 1 END) OVER (PARTITION BY host_id, metric ORDER BY ts, capture_id
                                                          ROWS UNBOUNDED PRECEDING) AS grp
  FROM r
)
SELECT host_id, metric, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS readings, max(value) AS peak_value
FROM s WHERE urgent GROUP BY host_id, metric, grp
