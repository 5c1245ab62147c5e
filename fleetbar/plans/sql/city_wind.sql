-- Wind speed in km/h and 16-point compass direction per city observation.
WITH w AS (
{weather_observations}
)
SELECT reply_id, site_id, observed, wind_ms * 3.6 AS speed_kmh,
  (['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'])
    [CAST(floor((((wind_deg % 360) + 360) % 360) / 22.5) AS INTEGER) + 1] AS compass
FROM w WHERE shape = 'city'
