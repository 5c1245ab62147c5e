-- A full battery's runtime per laptop and week, against the best week so far.
WITH lines AS (
  SELECT host_id, date_trunc('week', taken_at)::DATE AS week, unnest(string_split(body, chr(10))) AS line
  FROM (SELECT DISTINCT * FROM battery_log)
), d AS (
  SELECT host_id, week, TRY_CAST(regexp_extract(line, '([0-9]+)%', 1) AS INTEGER) AS x,
         regexp_extract(line, '%.*?([0-9]+):([0-9]+)', 1)::INTEGER * 60 + regexp_extract(line, '%.*?([0-9]+):([0-9]+)', 2)::INTEGER AS y
  FROM lines WHERE regexp_matches(line, '^Battery\s+[0-9]+:\s*Discharging\s*,\s*[0-9]+%\s*,.*?[0-9]+:[0-9]+')
), f AS (
  SELECT host_id, week, count(*) AS samples, avg(y) + (100 - avg(x)) * covar_pop(x, y) / var_pop(x) AS full_runtime_min
  FROM d WHERE x > 0 GROUP BY host_id, week HAVING count(*) >= 5 AND min(x) < max(x)
), b AS (
  SELECT *, max(full_runtime_min) OVER (PARTITION BY host_id ORDER BY week) AS best_runtime_min FROM f
)
SELECT *, CASE WHEN best_runtime_min > 0 THEN full_runtime_min / best_runtime_min END AS runtime_share,
       coalesce(best_runtime_min > 0 AND full_runtime_min / best_runtime_min < 0.8, false) AS ageing
FROM b
