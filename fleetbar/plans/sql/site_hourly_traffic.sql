-- Bytes per site and UTC hour on hosts' primary interfaces.
WITH r AS (
{primary_rates}
)
SELECT h.site_id, date_trunc('hour', timezone('UTC', r.ts)) AS hour, count(DISTINCT r.host_id) AS hosts,
       CAST(sum(r.drx) AS BIGINT) AS rx_bytes, CAST(sum(r.dtx) AS BIGINT) AS tx_bytes
FROM r JOIN hosts h ON h.host_id = r.host_id WHERE h.site_id IS NOT NULL GROUP BY ALL
