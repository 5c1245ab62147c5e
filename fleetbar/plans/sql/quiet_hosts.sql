-- Hosts in service without a capture in the last hour before the newest capture.
WITH t AS (SELECT max(ts) AS t FROM captures),
last AS (SELECT host_id, max(ts) AS last_seen FROM captures GROUP BY host_id)
SELECT h.host_id, h.hostname, l.last_seen
FROM hosts h CROSS JOIN t LEFT JOIN last l USING (host_id)
WHERE (h.retired_at IS NULL OR h.retired_at > t.t)
  AND (l.last_seen IS NULL OR l.last_seen < t.t - INTERVAL 1 HOUR)
