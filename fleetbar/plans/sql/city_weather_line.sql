-- The city weather line per city reply.
WITH c AS (
{weather_classes}
), w AS (
{weather_observations}
), k AS (
{city_wind}
)
SELECT w.reply_id, w.site_id, w.fetched_at, w.observed, c.condition_class, w.temp_c, k.speed_kmh, k.compass
FROM w JOIN c USING (reply_id) JOIN k USING (reply_id) WHERE w.shape = 'city'
