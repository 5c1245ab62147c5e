-- Each chip temperature with the site's last outdoor temperature at most two hours earlier.
WITH t AS (
  SELECT g.capture_id, g.host_id, h.site_id, g.ts, g.value FROM ({gauge_readings}) g
  JOIN hosts h ON h.host_id = g.host_id WHERE g.metric = 'temperature' AND h.site_id IS NOT NULL
), o AS (
  SELECT reply_id, site_id, observed, temp_c FROM ({weather_observations}) WHERE temp_c IS NOT NULL
), m AS (
  SELECT t.*, o.temp_c, o.reply_id,
         row_number() OVER (PARTITION BY t.capture_id ORDER BY o.observed DESC NULLS LAST, o.reply_id DESC NULLS LAST) AS rn
  FROM t LEFT JOIN o ON o.site_id = t.site_id AND o.observed * 1000000 <= epoch_us(t.ts)
                    AND epoch_us(t.ts) - o.observed * 1000000 <= 7200000000
)
SELECT capture_id, host_id, site_id, ts, value AS chip_temp_c, temp_c AS outdoor_temp_c, reply_id FROM m WHERE rn = 1
