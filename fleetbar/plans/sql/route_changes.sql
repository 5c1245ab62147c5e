-- Each host's first route capture and every change of its default interface.
WITH r AS (
  SELECT DISTINCT capture_id, host_id, ts, body FROM captures WHERE probe = 'routes' AND body IS NOT NULL
), l AS (
  SELECT r.capture_id, t.line, t.pos
  FROM r, unnest(string_split(r.body, chr(10))) WITH ORDINALITY AS t(line, pos)
  WHERE starts_with(t.line, 'default via')
), f AS (
  SELECT capture_id,
         regexp_split_to_array(regexp_replace(arg_min(line, pos), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '\s+')[5] AS iface
  FROM l GROUP BY capture_id
), s AS (
  SELECT r.host_id, r.ts, r.capture_id, f.iface,
         lag(f.iface) OVER w AS previous_iface, row_number() OVER w AS rn
  FROM r LEFT JOIN f USING (capture_id) WINDOW w AS (PARTITION BY r.host_id ORDER BY r.ts, r.capture_id)
)
SELECT host_id, ts, capture_id, iface, previous_iface FROM s WHERE rn = 1 OR iface IS DISTINCT FROM previous_iface
