-- Parsed weather replies of both shapes (flat columns; alerts kept as JSON).
WITH r AS (
  SELECT reply_id, any_value(site_id) AS site_id, any_value(fetched_at) AS fetched_at, any_value(kind) AS kind,
         any_value(body) AS body
  FROM weather_replies GROUP BY reply_id
), j AS (
  SELECT reply_id, site_id, fetched_at, kind,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM r
), p AS (
  SELECT reply_id, site_id, fetched_at, kind AS shape,
    CASE kind WHEN 'onecall' THEN json_extract_string(j, '$.current.weather[0].main')
              ELSE json_extract_string(j, '$.weather[0].main') END AS condition,
    CASE kind WHEN 'onecall' THEN json_extract_string(j, '$.current.weather[0].description')
              ELSE json_extract_string(j, '$.weather[0].description') END AS description,
    CASE kind WHEN 'onecall' THEN TRY_CAST(json_extract(j, '$.current.feels_like') AS DOUBLE)
              ELSE TRY_CAST(json_extract(j, '$.main.temp') AS DOUBLE) END AS temp_c,
    CASE kind WHEN 'onecall' THEN TRY_CAST(json_extract(j, '$.current.dt') AS BIGINT)
              ELSE TRY_CAST(json_extract(j, '$.dt') AS BIGINT) END AS observed,
    CASE kind WHEN 'onecall' THEN TRY_CAST(json_extract(j, '$.current.sunrise') AS BIGINT) END AS sunrise,
    CASE kind WHEN 'onecall' THEN TRY_CAST(json_extract(j, '$.current.sunset') AS BIGINT) END AS sunset,
    CASE kind WHEN 'city' THEN TRY_CAST(json_extract(j, '$.wind.deg') AS DOUBLE) END AS wind_deg,
    CASE kind WHEN 'city' THEN TRY_CAST(json_extract(j, '$.wind.speed') AS DOUBLE) END AS wind_ms,
    CASE kind WHEN 'onecall' THEN json_extract(j, '$.alerts') END AS alerts_json
  FROM j WHERE kind IN ('onecall', 'city')
)
SELECT * FROM p WHERE observed IS NOT NULL
