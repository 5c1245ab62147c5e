-- Readings that depend on one capture each: CPU, temperature, disk, memory, acpi and sysfs batteries.
WITH g AS (
{gauge_readings}
), m AS (
{memory_use}
), a AS (
{acpi_rollup}
), u AS (
{battery_units}
)
SELECT capture_id, host_id, ts, metric, value, band, urgent FROM g
UNION ALL SELECT capture_id, host_id, ts, 'memory', pct, band, false FROM m
UNION ALL SELECT capture_id, host_id, ts, 'battery', pct, band, urgent FROM a WHERE has_battery
UNION ALL SELECT capture_id, host_id, ts, 'battery', pct,
                 (pct > 20)::INT + (pct > 40)::INT + (pct > 60)::INT + (pct > 80)::INT, false
          FROM u WHERE format = 'sysfs'
