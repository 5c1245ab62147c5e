-- Every change of band per host and metric.
WITH r AS (
{health_readings}
), s AS (
  SELECT *, lag(band) OVER (PARTITION BY host_id, metric ORDER BY ts, capture_id) AS prev
  FROM r WHERE band IS NOT NULL
)
SELECT host_id, metric, ts, capture_id, prev AS from_band, band AS to_band FROM s WHERE prev IS NOT NULL AND prev <> band
