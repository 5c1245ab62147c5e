-- CPU idle, chip temperature and root disk use, one value per capture.
WITH c AS (
  SELECT DISTINCT capture_id, host_id, ts, probe, body FROM captures
  WHERE probe IN ('mpstat', 'sensors', 'df') AND body IS NOT NULL
), lines AS (
  SELECT c.capture_id, c.host_id, c.ts, c.probe, t.line, t.pos
  FROM c, unnest(string_split(c.body, chr(10))) WITH ORDINALITY AS t(line, pos)
), mp AS (
  SELECT capture_id, host_id, ts, 'cpu_idle' AS metric,
         CAST(arg_min(regexp_extract(line, '\s([0-9]+\.[0-9]+)[\s\x00]?$', 1), pos) AS DOUBLE) AS value,
         CAST(NULL AS VARCHAR) AS detail
  FROM lines WHERE probe = 'mpstat' AND regexp_matches(line, '\s[0-9]+\.[0-9]+[\s\x00]?$') GROUP BY ALL
), se AS (
  SELECT capture_id, host_id, ts, 'temperature' AS metric,
         CAST(arg_min(regexp_extract(line, '^\s*temp1_input:\s*\+*(-?[0-9]+\.[0-9])', 1), pos) AS DOUBLE) AS value,
         CAST(NULL AS VARCHAR) AS detail
  FROM lines WHERE probe = 'sensors' AND regexp_matches(line, '^\s*temp1_input:\s*\+*-?[0-9]+\.[0-9]') GROUP BY ALL
), dfl AS (
  SELECT capture_id, host_id, ts, arg_min(line, pos) AS line
  FROM lines WHERE probe = 'df' AND strpos(line, '/') > 0 GROUP BY ALL
), dff AS (
  SELECT capture_id, host_id, ts,
         regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f FROM dfl
), d AS (
  SELECT capture_id, host_id, ts, 'disk_used' AS metric,
         TRY_CAST(regexp_replace(f[5], '%$', '') AS DOUBLE) AS value, f[4] AS detail FROM dff
)
SELECT * FROM mp UNION ALL SELECT * FROM se UNION ALL SELECT * FROM d WHERE value IS NOT NULL
