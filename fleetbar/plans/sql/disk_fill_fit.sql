-- Least-squares disk use over days since the host's first reading, and days until full.
WITH g AS (
  SELECT host_id, ts, capture_id, 100 - value AS used FROM ({gauge_readings}) WHERE metric = 'disk_free'
), d AS (
  SELECT *, (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY host_id)) / 86400e6 AS x FROM g
), f AS (
  SELECT host_id, count(*) AS readings, covar_pop(x, used) / var_pop(x) AS b, avg(x) AS mx, avg(used) AS my,
         arg_max(x, (ts, capture_id)) AS xl, min(x) AS x0, max(x) AS x1
  FROM d GROUP BY host_id
)
SELECT host_id, readings, b AS slope_pct_per_day, my + b * (xl - mx) AS fitted_used_pct,
       CASE WHEN b > 0 THEN (100 - (my + b * (xl - mx))) / b END AS days_to_full
FROM f WHERE readings >= 3 AND x0 < x1
