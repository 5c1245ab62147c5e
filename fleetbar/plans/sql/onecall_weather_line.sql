-- The full-forecast weather line per onecall reply.
WITH c AS (
{weather_classes}
), w AS (
{weather_observations}
)
SELECT w.reply_id, w.site_id, w.fetched_at, w.observed, c.condition_class, c.is_day, w.temp_c AS feels_like_c,
       c.temp_bucket, w.description,
       CASE WHEN json_type(w.alerts_json) = 'ARRAY' THEN json_extract_string(w.alerts_json, '$[0].event') END AS alert_event,
       CASE WHEN json_type(w.alerts_json) = 'ARRAY' THEN to_timestamp(TRY_CAST(json_extract(w.alerts_json, '$[0].start') AS BIGINT)) END AS alert_start,
       CASE WHEN json_type(w.alerts_json) = 'ARRAY' THEN to_timestamp(TRY_CAST(json_extract(w.alerts_json, '$[0].end') AS BIGINT)) END AS alert_end
FROM w JOIN c USING (reply_id) WHERE w.shape = 'onecall'
