-- Current settings naming a device that their host has never reported.
WITH lines AS (
  SELECT host_id, probe, capture_id, t.line, t.pos, lead(t.line) OVER (PARTITION BY capture_id ORDER BY t.pos) AS following
  FROM (SELECT DISTINCT * FROM captures WHERE probe IN ('sensors', 'acpi', 'upower')) c,
       unnest(string_split(c.body, chr(10))) WITH ORDINALITY AS t(line, pos)
), names AS (
  SELECT host_id, 'bandwidth' AS block, iface AS name FROM ({reported_interfaces})
  UNION SELECT host_id, 'temperature', line FROM lines WHERE probe = 'sensors' AND following LIKE 'Adapter:%'
  UNION SELECT host_id, 'battery', regexp_extract(line, '[0-9]+') FROM lines
        WHERE probe = 'acpi' AND regexp_matches(line, '^Battery\s+[0-9]+:\s*[^,]+,\s*[0-9]+%')
  UNION SELECT host_id, 'battery', regexp_extract(line, 'BAT([0-9]+)', 1) FROM lines
        WHERE probe = 'upower' AND regexp_matches(line, '^\s*native-path:\s*BAT[0-9]+\s*$')
), r AS (
  SELECT host_id, block, list_sort(list(name)) AS names FROM names GROUP BY host_id, block
)
SELECT s.host_id, s.block, s.instance, s.changed_at, coalesce(r.names, []) AS reported
FROM ({current_block_settings}) s LEFT JOIN r ON r.host_id = s.host_id AND r.block = s.block
WHERE s.block IN ('bandwidth', 'temperature', 'battery') AND s.instance <> ''
  AND NOT coalesce(list_contains(r.names, s.instance), false)
  AND NOT (s.block = 'battery' AND s.host_id IN (SELECT host_id FROM captures WHERE probe = 'sysfs'))
