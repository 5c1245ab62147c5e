-- For each health or network capture, its host's settings of the matching block at capture time.
WITH c AS (
  SELECT DISTINCT capture_id, host_id, ts,
    CASE probe WHEN 'mpstat' THEN 'cpu_usage' WHEN 'sensors' THEN 'temperature' WHEN 'df' THEN 'disk'
               WHEN 'meminfo' THEN 'memory' WHEN 'net_dev' THEN 'bandwidth' ELSE 'battery' END AS block
  FROM captures WHERE probe IN ('mpstat', 'sensors', 'df', 'meminfo', 'net_dev', 'acpi', 'upower', 'sysfs')
), v AS (
  SELECT * FROM (SELECT DISTINCT * FROM block_settings)
  WHERE NOT (block = 'bandwidth' AND unit IS NOT NULL AND unit NOT IN (
               'KB', 'KByte', 'KBytes', 'Kb', 'Kbit', 'Kbits', 'MB', 'MByte', 'MBytes', 'Mb', 'Mbit', 'Mbits',
               'GB', 'GByte', 'GBytes', 'Gb', 'Gbit', 'Gbits', 'TB', 'TByte', 'TBytes', 'Tb', 'Tbit', 'Tbits'))
    AND NOT (interval_s IS NOT NULL AND interval_s <= 0)
), m AS (
  SELECT c.capture_id, c.host_id, c.ts, c.block, v.action, v.change_id, v.interval_s, v.instance, v.warn, v.crit, v.unit,
         row_number() OVER (PARTITION BY c.capture_id ORDER BY v.changed_at DESC NULLS LAST, v.change_id DESC NULLS LAST) AS rn
  FROM c LEFT JOIN v ON v.host_id = c.host_id AND v.block = c.block AND v.changed_at <= c.ts
)
SELECT capture_id, host_id, ts, block,
       CASE WHEN action = 'set' THEN change_id END AS change_id,
       CASE WHEN action = 'set' THEN interval_s END AS interval_s,
       CASE WHEN action = 'set' THEN instance END AS instance,
       CASE WHEN action = 'set' THEN warn END AS warn,
       CASE WHEN action = 'set' THEN crit END AS crit,
       CASE WHEN action = 'set' THEN unit END AS unit
FROM m WHERE rn = 1
