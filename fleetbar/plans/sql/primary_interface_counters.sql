-- Counter rows of each host's primary interface.
WITH counters AS (
{interface_counters}
), p AS (
{primary_interfaces}
)
SELECT c.capture_id, c.host_id, c.ts, c.iface, c.rx_bytes, c.tx_bytes
FROM counters c SEMI JOIN p ON p.host_id = c.host_id AND p.iface = c.iface
