-- Hosts in service, silent and urgent, present weather and alerts in force per site.
WITH t AS (SELECT max(ts) AS t FROM captures),
h AS (
  SELECT site_id, count(*) AS in_service, count(*) FILTER (WHERE host_id IN (SELECT host_id FROM ({quiet_hosts}))) AS silent,
         count(*) FILTER (WHERE host_id IN (SELECT host_id FROM ({host_status_board}) WHERE any_urgent)) AS urgent
  FROM hosts, t WHERE retired_at IS NULL OR retired_at > t.t GROUP BY site_id
), w AS (
  SELECT c.site_id, c.condition_class, o.temp_c, to_timestamp(c.observed) AS observed_at,
         row_number() OVER (PARTITION BY c.site_id ORDER BY c.observed DESC, c.reply_id DESC) AS rn
  FROM ({weather_classes}) c JOIN ({weather_observations}) o ON o.reply_id = c.reply_id
), a AS (
  SELECT site_id, count(*) AS alerts FROM ({site_alert_log}), t WHERE starts_at <= t.t AND t.t < ends_at GROUP BY site_id
)
SELECT s.site_id, s.site_name, coalesce(in_service, 0) AS in_service, coalesce(silent, 0) AS silent, coalesce(urgent, 0) AS urgent,
       condition_class, temp_c, observed_at, coalesce(alerts, 0) AS alerts_in_force
FROM sites s LEFT JOIN h ON h.site_id = s.site_id LEFT JOIN w ON w.site_id = s.site_id AND w.rn = 1
LEFT JOIN a ON a.site_id = s.site_id
