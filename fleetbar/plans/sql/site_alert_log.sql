-- One entry per distinct alert per site with first and last report.
WITH w AS (
{weather_observations}
), a AS (
  SELECT reply_id, site_id, observed, unnest(json_extract(alerts_json, '$[*]')) AS a
  FROM w WHERE json_type(alerts_json) = 'ARRAY'
), f AS (
  SELECT reply_id, site_id, observed, json_extract_string(a, '$.event') AS event,
         TRY_CAST(json_extract(a, '$.start') AS BIGINT) AS s, TRY_CAST(json_extract(a, '$.end') AS BIGINT) AS e
  FROM a
)
SELECT site_id, event, to_timestamp(s) AS starts_at, to_timestamp(e) AS ends_at,
       to_timestamp(min(observed)) AS first_seen, to_timestamp(max(observed)) AS last_seen,
       count(DISTINCT reply_id) AS replies
FROM f GROUP BY site_id, event, s, e
