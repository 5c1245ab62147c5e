-- The ten hosts moving the most bytes per UTC day, loopback excluded.
WITH rates AS (
{reset_aware_pairs}
), per_host AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, host_id, CAST(sum(drx + dtx) AS BIGINT) AS total_bytes
  FROM rates WHERE iface <> 'lo' GROUP BY ALL
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY total_bytes DESC, host_id) AS INTEGER) AS rank,
         host_id, total_bytes FROM per_host
)
SELECT * FROM ranked WHERE rank <= 10
