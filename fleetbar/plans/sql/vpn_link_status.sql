-- VPN status per capture after removing spinner sequences.
WITH c AS (
  SELECT DISTINCT capture_id, host_id, ts,
         string_split(replace(coalesce(body, ''), chr(13) || '-' || chr(13) || '  ' || chr(13), ''), chr(10)) AS l
  FROM captures WHERE probe = 'vpn'
)
SELECT capture_id, host_id, ts,
  CASE WHEN starts_with(l[1], 'A new version of') THEN
         CASE WHEN l[2] = 'Status: Connected' THEN 'connected'
              WHEN l[2] = 'Status: Disconnected' THEN 'disconnected' ELSE 'unknown' END
       WHEN l[1] = 'Status: Connected' THEN 'connected'
       WHEN l[1] = 'Status: Disconnected' THEN 'disconnected'
       WHEN strpos(l[1], '/') > 0 OR strpos(l[1], '\') > 0 THEN 'error'
       ELSE 'unknown' END AS status,
  starts_with(l[1], 'A new version of') AS update_available
FROM c
