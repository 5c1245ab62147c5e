-- Captures and weather replies that their parser gives no row for, with a reason.
WITH parsed AS (
  SELECT capture_id FROM ({interface_counters})
  UNION SELECT capture_id FROM ({meminfo_lines})
  UNION SELECT capture_id FROM ({gauge_values})
  UNION SELECT capture_id FROM ({battery_units})
), c AS (
  SELECT DISTINCT capture_id, host_id, ts, probe, body IS NULL AS nb FROM captures
  WHERE probe IN ('net_dev', 'meminfo', 'mpstat', 'sensors', 'df', 'acpi', 'upower', 'sysfs')
), w AS (
  SELECT reply_id FROM ({weather_observations})
), r AS (
  SELECT DISTINCT reply_id, site_id, fetched_at, kind, body IS NULL AS nb FROM weather_replies
)
SELECT 'captures' AS source, capture_id AS record_id, host_id AS owner_id, ts, probe,
       CASE WHEN nb THEN 'null_body' ELSE 'unparsed' END AS reason
FROM c WHERE capture_id NOT IN (SELECT capture_id FROM parsed)
UNION ALL
SELECT 'weather_replies', reply_id, site_id, fetched_at, kind, CASE WHEN nb THEN 'null_body' ELSE 'unparsed' END
FROM r WHERE reply_id NOT IN (SELECT reply_id FROM w)
