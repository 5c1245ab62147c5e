-- One battery reading per report of the three formats.
WITH a AS (
{acpi_rollup}
), up AS (
{upower_alerts}
), u AS (
{battery_units}
)
SELECT capture_id, host_id, ts, 'acpi' AS format, has_battery, CAST(pct AS DOUBLE) AS value, state, band, urgent FROM a
UNION ALL SELECT capture_id, host_id, ts, 'upower', true, CAST(pct AS DOUBLE), direction, band, urgent FROM up
UNION ALL SELECT capture_id, host_id, ts, 'sysfs', true, CAST(pct AS DOUBLE), lower(state),
                 (pct > 20)::INT + (pct > 40)::INT + (pct > 60)::INT + (pct > 80)::INT, false
          FROM u WHERE format = 'sysfs'
