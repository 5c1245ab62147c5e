-- Least-squares minutes left against charge per laptop.
WITH d AS (
  SELECT host_id, pct, minutes_left FROM ({battery_units})
  WHERE format = 'acpi' AND state = 'Discharging' AND minutes_left IS NOT NULL AND pct > 0
), f AS (
  SELECT host_id, count(*) AS samples, covar_pop(pct, minutes_left) / var_pop(pct) AS b, avg(pct) AS mx,
         avg(minutes_left) AS my, min(pct) AS p0, max(pct) AS p1
  FROM d GROUP BY host_id
)
SELECT host_id, samples, b AS minutes_per_pct, my - b * mx AS intercept, my - b * mx + 100 * b AS full_runtime_min
FROM f WHERE samples >= 5 AND p0 < p1
