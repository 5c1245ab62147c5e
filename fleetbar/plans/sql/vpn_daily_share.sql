-- Daily share of VPN checks that found the client connected, per host.
WITH s AS (
{vpn_link_status}
)
SELECT host_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS checks,
       count(*) FILTER (WHERE status = 'connected') AS connected,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'unknown') AS unknown,
       count(*) FILTER (WHERE status = 'connected') / count(*) AS connected_share,
       bool_or(update_available) AS update_pending
FROM s GROUP BY ALL
