-- Per site and local day: observations, temperature extremes and distinct alert events.
WITH w AS (
{weather_observations}
), l AS (
  SELECT w.*, CAST(timezone(s.tz, to_timestamp(w.observed)) AS DATE) AS local_day
  FROM w JOIN sites s USING (site_id)
), ev AS (
  SELECT site_id, local_day, count(DISTINCT json_extract_string(a, '$.event')) AS alert_events
  FROM (SELECT site_id, local_day, unnest(json_extract(alerts_json, '$[*]')) AS a FROM l
        WHERE json_type(alerts_json) = 'ARRAY') GROUP BY ALL
)
SELECT site_id, local_day, count(*) AS observations, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       coalesce(any_value(ev.alert_events), 0) AS alert_events
FROM l LEFT JOIN ev USING (site_id, local_day) GROUP BY site_id, local_day
