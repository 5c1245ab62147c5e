-- Recent chip temperatures with their z-score against the host's earlier readings.
WITH g AS (
  SELECT * FROM ({gauge_readings}) WHERE metric = 'temperature'
), cut AS (
  SELECT max(ts) - INTERVAL 48 HOUR AS cut FROM g
), base AS (
  SELECT host_id, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS sd
  FROM g, cut WHERE g.ts < cut.cut GROUP BY host_id
)
SELECT g.capture_id, g.host_id, g.ts, g.value, (g.value - b.mean) / b.sd AS z, abs((g.value - b.mean) / b.sd) > 3 AS anomalous
FROM g, cut JOIN base b ON b.host_id = g.host_id
WHERE g.ts >= cut.cut AND b.n >= 10 AND b.sd > 0
