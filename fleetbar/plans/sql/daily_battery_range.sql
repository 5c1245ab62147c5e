-- Daily lowest, highest and last charge per host, with urgent reports.
WITH b AS (
  SELECT * FROM ({battery_reports}) WHERE value IS NOT NULL
)
SELECT host_id, CAST(timezone('UTC', ts) AS DATE) AS day, min(value) AS min_pct, max(value) AS max_pct,
       arg_max(value, (ts, capture_id)) AS last_pct, count(*) AS reports, count(*) FILTER (WHERE urgent) AS urgent_reports
FROM b GROUP BY ALL
