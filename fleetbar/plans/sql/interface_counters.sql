-- One row per interface line of each net_dev capture: received and sent byte counters.
WITH lines AS (
  SELECT c.capture_id, c.host_id, c.ts, t.line
  FROM captures c, unnest(string_split(c.body, chr(10))) AS t(line)
  WHERE c.probe = 'net_dev' AND c.body IS NOT NULL
), split AS (
  SELECT capture_id, host_id, ts,
         regexp_replace(split_part(line, ':', 1), '^\s+|\s+$', '', 'g') AS iface,
         regexp_replace(substr(line, strpos(line, ':') + 1), '^\s+|\s+$', '', 'g') AS rest
  FROM lines WHERE strpos(line, ':') > 0
), fields AS (
  SELECT capture_id, host_id, ts, iface,
         CASE WHEN rest = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rest, '\s+') END AS f
  FROM split
)
SELECT DISTINCT capture_id, host_id, ts, iface, TRY_CAST(f[1] AS BIGINT) AS rx_bytes, TRY_CAST(f[9] AS BIGINT) AS tx_bytes
FROM fields
WHERE iface <> '' AND strpos(iface, '|') = 0 AND len(f) >= 9
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[9], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
