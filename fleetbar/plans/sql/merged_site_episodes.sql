-- Urgent episodes of a site's hosts that overlap or lie at most five minutes apart, merged.
WITH e AS (
  SELECT h.site_id, u.* FROM ({urgent_runs}) u JOIN hosts h ON h.host_id = u.host_id WHERE h.site_id IS NOT NULL
), m AS (
  SELECT *, max(ended_at) OVER (PARTITION BY site_id ORDER BY started_at, ended_at, host_id, metric
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end FROM e
), g AS (
  SELECT *, sum(CASE WHEN started_at <= latest_end + INTERVAL 300 SECOND THEN 0 ELSE 1 END) OVER (
           PARTITION BY site_id ORDER BY started_at, ended_at, host_id, metric ROWS UNBOUNDED PRECEDING) AS incident FROM m
)
SELECT site_id, min(started_at) AS started_at, max(ended_at) AS ended_at, count(DISTINCT host_id) AS hosts, count(*) AS episodes,
       sum(readings)::BIGINT AS urgent_readings, list_sort(list(DISTINCT metric)) AS metrics
FROM g GROUP BY site_id, incident
