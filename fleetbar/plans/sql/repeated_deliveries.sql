-- Captures stored more than once, with the number of copies.
SELECT capture_id, any_value(host_id) AS host_id, any_value(probe) AS probe, any_value(ts) AS ts, count(*) AS copies
FROM captures GROUP BY capture_id HAVING count(*) > 1
