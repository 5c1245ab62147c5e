-- Network rates on each host's chosen interface (setting, else primary) in its chosen unit.
WITH cur AS (
{current_block_settings}
), p AS (
{primary_interfaces}
), choice AS (
  SELECT coalesce(p.host_id, b.host_id) AS host_id, coalesce(b.instance, p.iface) AS iface, coalesce(b.unit, 'MB') AS unit
  FROM p FULL JOIN (SELECT * FROM cur WHERE block = 'bandwidth') b ON b.host_id = p.host_id
), units AS (
  SELECT * FROM (VALUES ('KB', 1024.0), ('KByte', 1024.0), ('KBytes', 1024.0), ('Kb', 128.0), ('Kbit', 128.0), ('Kbits', 128.0),
    ('MB', 1048576.0), ('MByte', 1048576.0), ('MBytes', 1048576.0), ('Mb', 131072.0), ('Mbit', 131072.0), ('Mbits', 131072.0),
    ('GB', 1073741824.0), ('GByte', 1073741824.0), ('GBytes', 1073741824.0), ('Gb', 134217728.0), ('Gbit', 134217728.0),
    ('Gbits', 134217728.0), ('TB', 1099511627776.0), ('TByte', 1099511627776.0), ('TBytes', 1099511627776.0),
    ('Tb', 137438953472.0), ('Tbit', 137438953472.0), ('Tbits', 137438953472.0)) t(unit, bytes)
), counters AS (
  SELECT c.* FROM ({interface_counters}) c JOIN choice USING (host_id, iface)
), seq AS (
  SELECT *, lag(ts) OVER w AS pts, lag(rx_bytes) OVER w AS prx, lag(tx_bytes) OVER w AS ptx
  FROM counters WINDOW w AS (PARTITION BY host_id, iface ORDER BY ts, capture_id)
), pairs AS (
  SELECT capture_id, host_id, iface, ts, (epoch_us(ts) - epoch_us(pts)) / 1e6 AS el, rx_bytes - prx AS drx, tx_bytes - ptx AS dtx
  FROM seq WHERE pts IS NOT NULL AND rx_bytes >= prx AND tx_bytes >= ptx AND ts > pts
)
SELECT pairs.capture_id, pairs.host_id, pairs.iface, pairs.ts, choice.unit,
       drx / units.bytes / el AS rx_rate, dtx / units.bytes / el AS tx_rate,
       drx / units.bytes / el + dtx / units.bytes / el AS total_rate
FROM pairs JOIN choice USING (host_id, iface) JOIN units ON units.unit = choice.unit
