-- Per host: the latest VPN status, and how many checks and connected checks it has.
WITH s AS (
{vpn_link_status}
)
SELECT host_id, arg_max(ts, (ts, capture_id)) AS last_ts, arg_max(status, (ts, capture_id)) AS status,
       arg_max(update_available, (ts, capture_id)) AS update_available, count(*) AS captures,
       count(*) FILTER (WHERE status = 'connected') AS connected
FROM s GROUP BY host_id
