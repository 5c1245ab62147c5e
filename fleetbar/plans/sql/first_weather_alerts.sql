-- The first alert of every observation that carries one.
WITH w AS (
{weather_observations}
)
SELECT reply_id, site_id, to_timestamp(observed) AS observed_at,
       json_extract_string(alerts_json, '$[0].event') AS event,
       to_timestamp(TRY_CAST(json_extract(alerts_json, '$[0].start') AS BIGINT)) AS starts_at,
       to_timestamp(TRY_CAST(json_extract(alerts_json, '$[0].end') AS BIGINT)) AS ends_at
FROM w WHERE json_type(alerts_json) = 'ARRAY' AND json_array_length(alerts_json) > 0
