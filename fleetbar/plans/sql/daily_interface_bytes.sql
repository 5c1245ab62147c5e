-- Bytes per host, interface and UTC day over valid consecutive-sample pairs.
WITH rates AS (
{reset_aware_pairs}
)
SELECT host_id, iface, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(sum(drx) AS BIGINT) AS rx_bytes,
       CAST(sum(dtx) AS BIGINT) AS tx_bytes, count(*) AS intervals
FROM rates GROUP BY ALL
