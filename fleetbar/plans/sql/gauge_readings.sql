-- CPU use, temperature and free disk with default warning bands and urgent flags.
WITH g AS (
{gauge_values}
), r AS (
  SELECT capture_id, host_id, ts,
         CASE metric WHEN 'cpu_idle' THEN 'cpu' WHEN 'temperature' THEN 'temperature' ELSE 'disk_free' END AS metric,
         CASE WHEN metric IN ('cpu_idle', 'disk_used') THEN 100 - value ELSE value END AS value
  FROM g
), b AS (
  SELECT *, CASE WHEN metric = 'cpu' THEN (CASE WHEN value >= 80 THEN 2 WHEN value >= 50 THEN 1 ELSE 0 END)
                 WHEN metric = 'temperature' THEN (CASE WHEN value >= 90 THEN 2 WHEN value >= 70 THEN 1 ELSE 0 END)
                 ELSE (CASE WHEN value < 10 THEN 0 ELSE 1 END) END AS band
  FROM r
)
SELECT capture_id, host_id, ts, metric, value, band, metric <> 'disk_free' AND band = 2 AS urgent FROM b
