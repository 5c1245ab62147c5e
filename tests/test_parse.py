from pyspark.sql import functions as F

from fleetbar.operators import parse
from fleetbar.sources import schemas
from tests.conftest import at, captures_df, rows_of

NET_HEADER = ("Inter-|   Receive                                                |  Transmit\n"
              " face |bytes    packets errs drop fifo frame compressed multicast|bytes    packets errs\n")


def test_net_lines_with_and_without_space_after_colon(spark):
    body = NET_HEADER + "  eth0: 1000 10 0 0 0 0 0 0 2000 20 0 0 0 0 0 0\n" + \
        "enp0s25:1000 10 0 0 0 0 0 0 2000 20 0 0 0 0 0 0\n" + "  short: 1 2 3\n"
    c = captures_df(spark, [(1, 7, 0, "net_dev", body), (1, 7, 0, "net_dev", body)])
    got = rows_of(parse.net_counter_parse(c), "capture_id", "iface", "rx_bytes", "tx_bytes")
    assert got == [(1, "enp0s25", 1000, 2000), (1, "eth0", 1000, 2000)]


def test_meminfo_first_line_of_a_name_wins_and_decoys_stay_separate(spark):
    body = "MemTotal: 1000 kB\nCached: 50 kB\nSwapCached: 500 kB\nCached: 70 kB\nbad line\nHugePages_Total:  0\n"
    c = captures_df(spark, [(2, 7, 0, "meminfo", body)])
    got = dict(rows_of(parse.meminfo_parse(c), "key", "kb"))
    assert got == {"MemTotal": 1000, "Cached": 50, "SwapCached": 500, "HugePages_Total": 0}


def test_gauges_cut_temperature_and_read_disk_fields(spark):
    mp = ("Linux 6.8 (h) \t03/02/2026\n\n10:00:00 AM  CPU  %usr  %idle\n"
          "10:00:00 AM  all   19.35   50.01\nAverage:  all 1.0 99.00\n")
    c = captures_df(spark, [
        (1, 7, 0, "mpstat", mp),
        (2, 7, 0, "sensors", "chip\n  temp1_input: 69.990\n"),
        (3, 7, 0, "sensors", "chip\n  temp1_input: -5.670\n"),
        (4, 7, 0, "sensors", "chip\n  temp1_input: +70.000\n"),
        (5, 7, 0, "df", "Filesystem Size Used Avail Use% Mounted on\n/dev/sda1 100G 91G 9.0G 91% /\n"),
        (6, 7, 0, "sensors", "chip\n  temp2_input: 40.0\n"),
        (7, 7, 0, "mpstat", "12:00:01 all 15,00 80,00\n"),
        (8, 7, 0, "df", "Filesystem Size Used Avail Use% Mounted on\n/dev/sda1 100G 91G 9.0G x% /\n"),
    ])
    got = rows_of(parse.gauge_parse(c), "capture_id", "metric", "value", "detail")
    assert got == [(1, "cpu_idle", 50.01, None), (2, "temperature", 69.9, None),
                   (3, "temperature", -5.6, None), (4, "temperature", 70.0, None),
                   (5, "disk_used", 91.0, "9.0G")]


def test_battery_formats(spark):
    c = captures_df(spark, [
        (1, 7, 0, "acpi", "Battery 0: Discharging, 55%, 01:30:00 remaining\n"
                          "Battery 1: Unknown, 0%, rate information unavailable\n"
                          "Battery 2: Charging, 20%, 00:45:00 until charged\n"),
        (2, 7, 0, "acpi", ""),
        (3, 7, 0, "upower", "  state:               Discharging\n  percentage:          4%\n"),
        (4, 7, 0, "sysfs", "20\nDischarging"),
        (5, 7, 0, "sysfs", "-3\nDischarging"),
        (6, 7, 0, "acpi", "nope"),
        (7, 7, 0, "upower", "  state: charging\n"),
    ])
    got = rows_of(parse.battery_parse(c), "capture_id", "format", "unit_pos", "state", "pct", "minutes_left")
    assert got == [(1, "acpi", 0, "Discharging", 55, 90), (1, "acpi", 1, "Unknown", 0, None),
                   (1, "acpi", 2, "Charging", 20, 45), (2, "acpi", None, None, None, None),
                   (3, "upower", 0, "discharging", 4, None), (4, "sysfs", 0, "Discharging", 20, None)]


def test_weather_shapes_and_unusable_replies(spark):
    onecall = ('{"current": {"dt": 100, "sunrise": 50, "sunset": 150, "feels_like": 3.5, '
               '"weather": [{"main": "Clear", "description": "clear \\u00e9"}]}, '
               '"alerts": [{"event": "Wind", "start": 1, "end": 2}, {"event": "Rain", "start": 3}]}')
    city = '{"dt": 200, "weather": [], "main": {"temp": 7.0}, "wind": {"speed": 10}}'
    rows = [(1, 9, at(0), "onecall", onecall), (2, 9, at(0), "city", city), (3, 9, at(0), "onecall", "nope"),
            (4, 9, at(0), "city", '{"cod": 401}'), (5, 9, at(0), "onecall", None), (1, 9, at(0), "onecall", onecall)]
    w = spark.createDataFrame(rows, schemas.WEATHER_REPLIES)
    got = {r["reply_id"]: r for r in parse.weather_parse(w).collect()}
    assert set(got) == {1, 2}
    assert got[1]["condition"] == "Clear" and got[1]["description"] == "clear é"
    assert got[1]["temp_c"] == 3.5 and got[1]["sunrise"] == 50
    assert [(a["event"], a["start"], a["end"]) for a in got[1]["alerts"]] == [("Wind", 1, 2), ("Rain", 3, None)]
    assert got[2]["condition"] is None and got[2]["wind_ms"] == 10.0 and got[2]["wind_deg"] is None
    rej = rows_of(parse.rejected_replies(w), "record_id", "reason")
    assert rej == [(3, "unparsed"), (4, "unparsed"), (5, "null_body")]


def test_every_covered_capture_is_parsed_or_rejected_never_both(spark, data_dir):
    c = spark.read.parquet(f"{data_dir}/odd/captures.parquet")
    covered = c.filter(F.col("probe").isin(list(parse.PARSED_PROBES))).select("capture_id").distinct()
    parsed = (parse.net_counter_parse(c).select("capture_id")
              .unionByName(parse.meminfo_parse(c).select("capture_id"))
              .unionByName(parse.gauge_parse(c).select("capture_id"))
              .unionByName(parse.battery_parse(c).select("capture_id")).distinct())
    rejected = parse.rejected_captures(c).select(F.col("record_id").alias("capture_id"))
    assert parsed.join(rejected, "capture_id").count() == 0
    assert parsed.unionByName(rejected).distinct().count() == covered.count()


def test_sensors_without_reading_is_rejected(spark):
    c = captures_df(spark, [(1, 7, 0, "sensors", "chip\n  temp2_input: 40.0\n"), (2, 7, 0, "df", None),
                            (3, 7, 0, "acpi", ""), (4, 7, 0, "vpn", "x")])
    assert rows_of(parse.rejected_captures(c), "record_id", "reason") == [(1, "unparsed"), (2, "null_body")]


def test_link_status(spark):
    # Made-up VPN client output for the test.
    c = captures_df(spark, [
        (1, 7, 0, "vpn", "A new version of the client is available\n\r-\r  \rStatus: Connected\n"),
        (2, 7, 0, "vpn", "/"),
        (3, 7, 0, "vpn", ""),
        (4, 7, 0, "vpn", None),
        (5, 7, 0, "vpn", "\r-\r  \rStatus: Disconnected\n"),
        (6, 7, 0, "vpn", "Cannot reach /run/daemon.sock\n"),
        (7, 7, 0, "vpn", "status: connected"),
    ])
    got = rows_of(parse.link_status(c), "capture_id", "status", "update_available")
    assert got == [(1, "connected", True), (2, "error", False), (3, "unknown", False), (4, "unknown", False),
                   (5, "disconnected", False), (6, "error", False), (7, "unknown", False)]
