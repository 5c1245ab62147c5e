-- acpi, upower and sysfs battery reports as one table of units.
WITH c AS (
  SELECT DISTINCT capture_id, host_id, ts, probe, body FROM captures
  WHERE probe IN ('acpi', 'upower', 'sysfs') AND body IS NOT NULL
), lines AS (
  SELECT c.capture_id, c.host_id, c.ts, c.probe, t.line, t.pos
  FROM c, unnest(string_split(c.body, chr(10))) WITH ORDINALITY AS t(line, pos)
), acpi_lines AS (
  SELECT capture_id, host_id, ts, pos,
    regexp_extract(line, '^Battery\s+[0-9]+:\s*([^,]+?)\s*,\s*([0-9]+)%(?:\s*,\s*(.*?))?\s*$', 1) AS state,
    TRY_CAST(regexp_extract(line, '^Battery\s+[0-9]+:\s*([^,]+?)\s*,\s*([0-9]+)%(?:\s*,\s*(.*?))?\s*$', 2) AS INTEGER) AS pct,
    regexp_extract(line, '^Battery\s+[0-9]+:\s*([^,]+?)\s*,\s*([0-9]+)%(?:\s*,\s*(.*?))?\s*$', 3) AS rest
  FROM lines
  WHERE probe = 'acpi' AND regexp_matches(line, '^Battery\s+[0-9]+:\s*([^,]+?)\s*,\s*([0-9]+)%(?:\s*,\s*(.*?))?\s*$')
), acpi AS (
  SELECT capture_id, host_id, ts, 'acpi' AS format,
    CAST(row_number() OVER (PARTITION BY capture_id ORDER BY pos) - 1 AS INTEGER) AS unit_pos, state, pct,
    CASE WHEN regexp_matches(rest, '[0-9]+:[0-9]+')
         THEN CAST(TRY_CAST(regexp_extract(rest, '([0-9]+):([0-9]+)', 1) AS INTEGER) * 60
                   + TRY_CAST(regexp_extract(rest, '([0-9]+):([0-9]+)', 2) AS INTEGER) AS INTEGER) END AS minutes_left
  FROM acpi_lines
), no_battery AS (
  SELECT capture_id, host_id, ts, 'acpi' AS format, CAST(NULL AS INTEGER) AS unit_pos, CAST(NULL AS VARCHAR) AS state,
         CAST(NULL AS INTEGER) AS pct, CAST(NULL AS INTEGER) AS minutes_left
  FROM c WHERE probe = 'acpi' AND regexp_replace(body, '[ \t\n\x0B\f\r]', '', 'g') = ''
), upower AS (
  SELECT capture_id, host_id, ts, 'upower' AS format, 0 AS unit_pos,
    lower(arg_min(regexp_extract(line, '^\s*state:\s*(\S+)', 1), pos)
          FILTER (WHERE regexp_matches(line, '^\s*state:\s*(\S+)'))) AS state,
    TRY_CAST(arg_min(regexp_extract(line, '^\s*percentage:\s*([0-9]+)%', 1), pos)
             FILTER (WHERE regexp_matches(line, '^\s*percentage:\s*([0-9]+)%')) AS INTEGER) AS pct,
    CAST(NULL AS INTEGER) AS minutes_left
  FROM lines WHERE probe = 'upower' GROUP BY capture_id, host_id, ts
), sysfs_lines AS (
  SELECT capture_id, host_id, ts,
    regexp_replace(string_split(body, chr(10))[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS l1,
    regexp_replace(string_split(body, chr(10))[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS l2
  FROM c WHERE probe = 'sysfs'
), sysfs AS (
  SELECT capture_id, host_id, ts, 'sysfs' AS format, 0 AS unit_pos, l2 AS state, TRY_CAST(l1 AS INTEGER) AS pct,
         CAST(NULL AS INTEGER) AS minutes_left
  FROM sysfs_lines WHERE regexp_full_match(l1, '[0-9]+') AND TRY_CAST(l1 AS INTEGER) IS NOT NULL AND l2 <> ''
)
SELECT * FROM acpi WHERE pct IS NOT NULL
UNION ALL SELECT * FROM no_battery
UNION ALL SELECT * FROM upower WHERE state IS NOT NULL AND pct IS NOT NULL
UNION ALL SELECT * FROM sysfs
