-- Parsed weather replies of both shapes, alerts as a list of (event, start, end).
SELECT reply_id, site_id, fetched_at, shape, condition, description, temp_c, observed, sunrise, sunset, wind_deg, wind_ms,
  CASE WHEN json_type(alerts_json) = 'ARRAY' THEN
    list_transform(json_extract(alerts_json, '$[*]'), lambda a: {
      'event': json_extract_string(a, '$.event'),
      'start': TRY_CAST(json_extract(a, '$.start') AS BIGINT),
      'end': TRY_CAST(json_extract(a, '$.end') AS BIGINT)}) END AS alerts
FROM ({weather_observations})
