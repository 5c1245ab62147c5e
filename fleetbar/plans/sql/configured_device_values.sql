-- Readings of the battery or chip that the settings in force name.
WITH s AS (
{settings_at_capture}
), c AS (
  SELECT DISTINCT b.capture_id, b.host_id, b.ts, b.probe, b.body, s.warn, s.crit,
         CASE WHEN b.probe = 'sensors' THEN nullif(s.instance, '') ELSE coalesce(nullif(s.instance, ''), '0') END AS device
  FROM captures b JOIN s ON s.capture_id = b.capture_id WHERE b.probe IN ('acpi', 'upower', 'sensors')
), lines AS (
  SELECT c.*, t.line, t.pos, lead(t.line) OVER (PARTITION BY capture_id ORDER BY t.pos) AS following
  FROM c, unnest(string_split(c.body, chr(10))) WITH ORDINALITY AS t(line, pos)
), sections AS (
  SELECT *, last_value(CASE WHEN following LIKE 'Adapter:%' THEN line END IGNORE NULLS) OVER (PARTITION BY capture_id ORDER BY pos) AS chip,
         last_value(CASE WHEN regexp_matches(line, '^\s*native-path:') THEN regexp_extract(line, 'BAT([0-9]+)\s*$', 1) END IGNORE NULLS)
           OVER (PARTITION BY capture_id ORDER BY pos) AS unit
  FROM lines
), temperature AS (
  SELECT capture_id, host_id, ts, 'temperature' AS metric, device, coalesce(warn, 70) AS warn, coalesce(crit, 90) AS crit,
         arg_min(regexp_extract(line, '(-?[0-9]+\.[0-9])', 1)::DOUBLE, pos) AS value
  FROM sections WHERE probe = 'sensors' AND (device IS NULL OR chip = device) AND regexp_matches(line, '^\s+temp1_input:\s+\+*-?[0-9]+\.[0-9]')
  GROUP BY ALL
), battery AS (
  SELECT capture_id, host_id, ts, device, arg_min(lower(trim(regexp_extract(line, ':([^,]+),', 1))), pos) AS state,
         arg_min(regexp_extract(line, '([0-9]+)%', 1)::DOUBLE, pos) AS value
  FROM sections WHERE probe = 'acpi' AND regexp_extract(line, '^Battery\s+([0-9]+):', 1) = device AND regexp_matches(line, ',\s*[0-9]+%\s*(,|$)')
  GROUP BY ALL
  UNION ALL
  SELECT capture_id, host_id, ts, device, lower(arg_min(regexp_extract(line, 'state:\s*(\S+)', 1), pos) FILTER (WHERE regexp_matches(line, '^\s*state:\s*\S'))),
         arg_min(regexp_extract(line, '([0-9]+)%', 1), pos) FILTER (WHERE regexp_matches(line, '^\s*percentage:\s*[0-9]+%'))::DOUBLE
  FROM sections WHERE probe = 'upower' AND unit = device GROUP BY ALL
)
SELECT capture_id, host_id, ts, metric, device, value,
       CASE WHEN value >= crit THEN 2 WHEN value >= warn THEN 1 ELSE 0 END AS band, value >= crit AS urgent
FROM temperature
UNION ALL
SELECT capture_id, host_id, ts, 'battery', device, value,
       CASE WHEN state = 'discharging' THEN (value >= 20)::INT + (value >= 40)::INT + (value >= 60)::INT + (value >= 85)::INT END,
       state = 'discharging' AND value < 5
FROM battery WHERE state IS NOT NULL AND value IS NOT NULL
