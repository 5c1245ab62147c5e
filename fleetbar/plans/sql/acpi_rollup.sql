-- One charge level, state and time left per acpi report, with band and urgency.
WITH u AS (
{battery_units}
), g AS (
  SELECT capture_id, host_id, ts, bool_or(unit_pos IS NOT NULL) AS has_battery,
    CASE WHEN count(*) FILTER (WHERE pct > 0) > 0
         THEN CAST(floor(sum(pct) FILTER (WHERE pct > 0) / count(*) FILTER (WHERE pct > 0)) AS INTEGER) ELSE 0 END AS p,
    arg_min(state, unit_pos) AS first_state,
    arg_min(minutes_left, unit_pos) FILTER (WHERE minutes_left IS NOT NULL) AS m
  FROM u WHERE format = 'acpi' GROUP BY capture_id, host_id, ts
), s AS (
  SELECT *, CASE first_state WHEN 'Discharging' THEN 'discharging' WHEN 'Full' THEN 'full'
                             WHEN 'Unknown' THEN 'unknown' ELSE 'charging' END AS st FROM g
)
SELECT capture_id, host_id, ts, has_battery,
  CASE WHEN has_battery THEN p END AS pct,
  CASE WHEN has_battery THEN st END AS state,
  CASE WHEN has_battery AND st NOT IN ('full', 'unknown') THEN m END AS minutes_left,
  CASE WHEN has_battery THEN (CASE WHEN p >= 80 THEN 8 ELSE CAST(p // 10 AS INTEGER) END) END AS band,
  has_battery AND p < 10 AS urgent
FROM s
