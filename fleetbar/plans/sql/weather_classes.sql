-- Day or night, condition class and temperature bucket per observation.
WITH w AS (
{weather_observations}
), d AS (
  SELECT *, CASE WHEN shape = 'onecall' THEN observed > sunrise AND observed < sunset END AS is_day,
         CAST(trunc(temp_c) AS INTEGER) AS t FROM w
)
SELECT reply_id, site_id, shape, observed, is_day,
  CASE WHEN shape = 'onecall' THEN
         CASE WHEN condition = 'Clouds' THEN CASE WHEN coalesce(is_day, false) THEN 'clouds_day' ELSE 'clouds_night' END
              WHEN condition = 'Drizzle' THEN CASE WHEN coalesce(is_day, false) THEN 'drizzle_day' ELSE 'drizzle_night' END
              WHEN condition = 'Clear' THEN CASE WHEN coalesce(is_day, false) THEN 'clear_day' ELSE 'clear_night' END
              WHEN condition = 'Rain' THEN 'rain' WHEN condition = 'Thunderstorm' THEN 'thunderstorm'
              WHEN condition = 'Snow' THEN 'snow' ELSE 'other' END
       ELSE CASE WHEN condition = 'Clouds' THEN 'clouds' WHEN condition = 'Rain' THEN 'rain'
                 WHEN condition = 'Snow' THEN 'snow' ELSE 'other' END END AS condition_class,
  CASE WHEN temp_c IS NULL THEN NULL WHEN t < -11 THEN -1 WHEN t > 35 THEN 47 ELSE t + 11 END AS temp_bucket
FROM d
