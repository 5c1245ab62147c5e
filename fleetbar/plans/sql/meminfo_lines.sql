-- One row per Name: value line of each meminfo capture, first line of a name only.
WITH lines AS (
  SELECT c.capture_id, c.host_id, c.ts, t.line, t.pos
  FROM (SELECT DISTINCT capture_id, host_id, ts, body FROM captures WHERE probe = 'meminfo' AND body IS NOT NULL) c,
       unnest(string_split(c.body, chr(10))) WITH ORDINALITY AS t(line, pos)
), m AS (
  SELECT capture_id, host_id, ts, pos,
         regexp_extract(line, '^([A-Za-z0-9_()]+):\s+([0-9]+)(?:\s+kB)?\s*$', 1) AS key,
         TRY_CAST(regexp_extract(line, '^([A-Za-z0-9_()]+):\s+([0-9]+)(?:\s+kB)?\s*$', 2) AS BIGINT) AS kb
  FROM lines WHERE regexp_matches(line, '^([A-Za-z0-9_()]+):\s+([0-9]+)(?:\s+kB)?\s*$')
), f AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id, key ORDER BY pos) AS rn FROM m
)
SELECT capture_id, host_id, ts, key, kb FROM f WHERE rn = 1 AND kb IS NOT NULL
