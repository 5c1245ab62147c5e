-- Current status-bar settings per host and block from the valid changes.
WITH c AS (SELECT DISTINCT * FROM block_settings),
v AS (
  SELECT * FROM c
  WHERE NOT (block = 'bandwidth' AND unit IS NOT NULL AND unit NOT IN (
               'KB', 'KByte', 'KBytes', 'Kb', 'Kbit', 'Kbits', 'MB', 'MByte', 'MBytes', 'Mb', 'Mbit', 'Mbits',
               'GB', 'GByte', 'GBytes', 'Gb', 'Gbit', 'Gbits', 'TB', 'TByte', 'TBytes', 'Tb', 'Tbit', 'Tbits'))
    AND NOT (interval_s IS NOT NULL AND interval_s <= 0)
), d AS (
  SELECT *, row_number() OVER (PARTITION BY host_id, block ORDER BY changed_at DESC, change_id DESC) AS rn FROM v
)
SELECT host_id, block, change_id, changed_at, interval_s, instance, warn, crit, unit
FROM d WHERE rn = 1 AND action = 'set'
