-- The board over the block readings judged by each host's settings.
WITH r AS (
  SELECT capture_id, host_id, ts, 'cpu' AS metric, value, band, urgent FROM ({cpu_with_host_thresholds})
  UNION ALL SELECT capture_id, host_id, ts, 'temperature', value, band, urgent FROM ({temperature_with_host_thresholds})
  UNION ALL SELECT capture_id, host_id, ts, 'disk_free', free_pct, band, false FROM ({disk_with_host_mark})
  UNION ALL SELECT capture_id, host_id, ts, 'memory', pct, band, false FROM ({memory_as_configured})
  UNION ALL SELECT capture_id, host_id, ts, 'battery', value, band, urgent FROM ({battery_reports}) WHERE has_battery
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY host_id, metric ORDER BY ts DESC, value DESC NULLS LAST, capture_id DESC) AS rn
    FROM r) WHERE rn = 1
)
SELECT host_id, max(ts) AS as_of,
  any_value(value) FILTER (WHERE metric = 'cpu') AS cpu_value, any_value(band) FILTER (WHERE metric = 'cpu') AS cpu_band,
  any_value(value) FILTER (WHERE metric = 'temperature') AS temperature_value,
  any_value(band) FILTER (WHERE metric = 'temperature') AS temperature_band,
  any_value(value) FILTER (WHERE metric = 'disk_free') AS disk_free_value,
  any_value(band) FILTER (WHERE metric = 'disk_free') AS disk_free_band,
  any_value(value) FILTER (WHERE metric = 'memory') AS memory_value,
  any_value(band) FILTER (WHERE metric = 'memory') AS memory_band,
  any_value(value) FILTER (WHERE metric = 'battery') AS battery_value,
  any_value(band) FILTER (WHERE metric = 'battery') AS battery_band,
  bool_or(urgent) AS any_urgent
FROM latest GROUP BY host_id
