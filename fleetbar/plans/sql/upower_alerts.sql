-- upower reports with charging direction (adapter fallback), level, band and urgency.
WITH u AS (
{battery_units}
), ac AS (
  SELECT host_id, ts, adapter FROM (
    SELECT host_id, ts, NULLIF(regexp_extract(body, ':\s*(\S+)', 1), '') AS adapter,
           row_number() OVER (PARTITION BY host_id, ts ORDER BY capture_id) AS rn
    FROM captures WHERE probe = 'ac') WHERE rn = 1
)
SELECT u.capture_id, u.host_id, u.ts, u.pct, u.state,
  CASE WHEN u.state = 'discharging' THEN 'discharging' WHEN u.state = 'charging' THEN 'charging'
       WHEN u.state = 'unknown' AND ac.adapter = 'on-line' THEN 'charging'
       WHEN u.state = 'unknown' AND ac.adapter = 'off-line' THEN 'discharging' END AS direction,
  (u.pct >= 20)::INT + (u.pct >= 45)::INT + (u.pct >= 70)::INT + (u.pct >= 95)::INT AS level,
  CASE WHEN u.state = 'discharging' THEN (u.pct >= 20)::INT + (u.pct >= 40)::INT + (u.pct >= 60)::INT + (u.pct >= 85)::INT END AS band,
  coalesce(u.state = 'discharging' AND u.pct < 5, false) AS urgent
FROM u LEFT JOIN ac ON ac.host_id = u.host_id AND ac.ts = u.ts
WHERE u.format = 'upower'
