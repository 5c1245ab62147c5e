-- Each host's latest value and band per health metric and its network rates, with an urgency flag.
WITH r AS (
{health_readings}
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY host_id, metric ORDER BY ts DESC, value DESC NULLS LAST, capture_id DESC) AS rn
    FROM r WHERE metric IN ('cpu', 'temperature', 'disk_free', 'memory', 'battery', 'net_rx', 'net_tx')) WHERE rn = 1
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
  any_value(value) FILTER (WHERE metric = 'net_rx') AS net_rx_value,
  any_value(value) FILTER (WHERE metric = 'net_tx') AS net_tx_value,
  bool_or(urgent) AS any_urgent
FROM latest GROUP BY host_id
