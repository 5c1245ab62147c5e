-- Every health measure of every host as one long readings table.
WITH g AS (
{gauge_readings}
), m AS (
{memory_use}
), a AS (
{acpi_rollup}
), up AS (
{upower_alerts}
), u AS (
{battery_units}
), n AS (
{primary_rates}
)
SELECT capture_id, host_id, ts, metric, value, band, urgent FROM g
UNION ALL SELECT capture_id, host_id, ts, 'memory', pct, band, false FROM m
UNION ALL SELECT capture_id, host_id, ts, 'battery', pct, band, urgent FROM a WHERE has_battery
UNION ALL SELECT capture_id, host_id, ts, 'battery', pct, band, urgent FROM up
UNION ALL SELECT capture_id, host_id, ts, 'battery', pct,
                 (pct > 20)::INT + (pct > 40)::INT + (pct > 60)::INT + (pct > 80)::INT, false
          FROM u WHERE format = 'sysfs'
UNION ALL SELECT capture_id, host_id, ts, 'net_rx', rx_rate, NULL, false FROM n
UNION ALL SELECT capture_id, host_id, ts, 'net_tx', tx_rate, NULL, false FROM n
