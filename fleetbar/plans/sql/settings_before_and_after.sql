-- Every settings change with the values before and after it.
WITH c AS (
  SELECT DISTINCT *, (NOT (block = 'bandwidth' AND unit IS NOT NULL AND unit NOT IN (
            'KB', 'KByte', 'KBytes', 'Kb', 'Kbit', 'Kbits', 'MB', 'MByte', 'MBytes', 'Mb', 'Mbit', 'Mbits',
            'GB', 'GByte', 'GBytes', 'Gb', 'Gbit', 'Gbits', 'TB', 'TByte', 'TBytes', 'Tb', 'Tbit', 'Tbits'))
          AND NOT (interval_s IS NOT NULL AND interval_s <= 0)) AS valid
  FROM block_settings
), p AS (
  SELECT c.*, (SELECT v.change_id FROM c v WHERE v.valid AND v.host_id = c.host_id AND v.block = c.block
               AND (v.changed_at, v.change_id) < (c.changed_at, c.change_id)
               ORDER BY v.changed_at DESC, v.change_id DESC LIMIT 1) AS deciding
  FROM c
)
SELECT p.change_id, p.host_id, p.block, p.changed_at, p.action, p.valid, o.change_id AS previous_change_id,
       o.interval_s AS old_interval_s, o.instance AS old_instance, o.warn AS old_warn, o.crit AS old_crit, o.unit AS old_unit,
       CASE WHEN NOT p.valid THEN o.interval_s WHEN p.action = 'set' THEN p.interval_s END AS new_interval_s, CASE WHEN NOT p.valid THEN o.instance WHEN p.action = 'set' THEN p.instance END AS new_instance, CASE WHEN NOT p.valid THEN o.warn WHEN p.action = 'set' THEN p.warn END AS new_warn, CASE WHEN NOT p.valid THEN o.crit WHEN p.action = 'set' THEN p.crit END AS new_crit, CASE WHEN NOT p.valid THEN o.unit WHEN p.action = 'set' THEN p.unit END AS new_unit
FROM p LEFT JOIN c o ON o.change_id = p.deciding AND o.action = 'set'
