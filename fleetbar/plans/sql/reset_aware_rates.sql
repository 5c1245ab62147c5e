-- Reset-aware MB/s between consecutive counter samples of each host and interface.
WITH pairs AS (
{reset_aware_pairs}
)
SELECT capture_id, host_id, iface, ts, elapsed_s,
       drx / 1048576.0 / elapsed_s AS rx_rate, dtx / 1048576.0 / elapsed_s AS tx_rate,
       drx / 1048576.0 / elapsed_s + dtx / 1048576.0 / elapsed_s AS total_rate
FROM pairs
