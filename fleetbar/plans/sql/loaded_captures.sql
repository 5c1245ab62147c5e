-- Each capture once, columns unchanged, with its UTC day.
SELECT DISTINCT capture_id, host_id, ts, received_at, probe, body, CAST(timezone('UTC', ts) AS DATE) AS day FROM captures
