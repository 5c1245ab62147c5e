-- Every parsed measure on each of the fixed scales that apply to it.
WITH g AS (
{gauge_values}
), m AS (
{memory_use}
), a AS (
{acpi_rollup}
), u AS (
{battery_units}
), v AS (
  SELECT capture_id, host_id, ts, 'cpu' AS scale, 100 - value AS measure FROM g WHERE metric = 'cpu_idle'
  UNION ALL SELECT capture_id, host_id, ts, 'temperature', value FROM g WHERE metric = 'temperature'
  UNION ALL SELECT capture_id, host_id, ts, 'temperature_level', value FROM g WHERE metric = 'temperature'
  UNION ALL SELECT capture_id, host_id, ts, 'disk_free', 100 - value FROM g WHERE metric = 'disk_used'
  UNION ALL SELECT capture_id, host_id, ts, 'memory', pct FROM m
  UNION ALL SELECT capture_id, host_id, ts, 'battery_decile', pct FROM a
  UNION ALL SELECT capture_id, host_id, ts, 'battery_level', pct FROM u WHERE format = 'upower'
  UNION ALL SELECT capture_id, host_id, ts, 'battery_discharge', pct FROM u WHERE format = 'upower'
  UNION ALL SELECT capture_id, host_id, ts, 'battery_quintile', pct FROM u WHERE format = 'sysfs'
)
SELECT capture_id, host_id, ts, scale, CAST(measure AS DOUBLE) AS measure,
  CASE WHEN measure IS NULL THEN NULL
       WHEN scale = 'cpu' THEN (measure >= 50)::INT + (measure >= 80)::INT
       WHEN scale = 'temperature' THEN (measure >= 70)::INT + (measure >= 90)::INT
       WHEN scale = 'temperature_level' THEN (measure >= 45)::INT + (measure >= 55)::INT + (measure >= 65)::INT + (measure >= 75)::INT
       WHEN scale = 'disk_free' THEN (measure >= 10)::INT
       WHEN scale = 'memory' THEN (measure > 70)::INT + (measure > 80)::INT + (measure > 90)::INT
       WHEN scale = 'battery_decile' THEN (measure >= 10)::INT + (measure >= 20)::INT + (measure >= 30)::INT + (measure >= 40)::INT
                                          + (measure >= 50)::INT + (measure >= 60)::INT + (measure >= 70)::INT + (measure >= 80)::INT
       WHEN scale = 'battery_level' THEN (measure >= 20)::INT + (measure >= 45)::INT + (measure >= 70)::INT + (measure >= 95)::INT
       WHEN scale = 'battery_discharge' THEN (measure >= 20)::INT + (measure >= 40)::INT + (measure >= 60)::INT + (measure >= 85)::INT
       WHEN scale = 'battery_quintile' THEN (measure > 20)::INT + (measure > 40)::INT + (measure > 60)::INT + (measure > 80)::INT
  END AS band
FROM v
