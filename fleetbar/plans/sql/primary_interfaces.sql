-- Each host's primary interface: field 5 of the first default route of its earliest route capture having one.
WITH r AS (
  SELECT DISTINCT capture_id, host_id, ts, body FROM captures WHERE probe = 'routes' AND body IS NOT NULL
), l AS (
  SELECT r.capture_id, r.host_id, r.ts, t.line, t.pos
  FROM r, unnest(string_split(r.body, chr(10))) WITH ORDINALITY AS t(line, pos)
  WHERE starts_with(t.line, 'default via')
), f AS (
  SELECT capture_id, host_id, ts,
         regexp_split_to_array(regexp_replace(arg_min(line, pos), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '\s+')[5] AS iface
  FROM l GROUP BY ALL
)
SELECT host_id, iface FROM (
  SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY ts, capture_id) AS rn FROM f WHERE iface IS NOT NULL
) WHERE rn = 1
