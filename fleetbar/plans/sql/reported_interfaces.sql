-- Interfaces each host reported, with first and last sighting and sample count.
WITH counters AS (
{interface_counters}
)
SELECT host_id, iface, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT capture_id) AS samples
FROM counters GROUP BY host_id, iface
