"""Ingest: raw probe text and weather replies into typed tables.

Each probe's parse is one row-local array expression over the capture body
(``split`` into lines, ``filter``/``transform`` with regular expressions), so
parsing needs no shuffle and stays inside whole-stage code generation.  The
same expression tells ``rejected_records`` whether a capture yields anything,
which makes "parsed or rejected, never both" hold by construction.

Repeated deliveries of a capture are identical, so they are removed *after*
parsing, on the narrow parsed rows rather than on the raw bodies, with
``distinct()``: whole-row de-duplication groups by the columns alone, so it
runs as a hash aggregate with map-side combining (``dropDuplicates`` on a
key would carry string columns in aggregate buffers and fall back to sorting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbar.functions.text import fields, first_match, lines, strip_ws

# Probes that the parsers read, by parser.
NET_PROBES = ("net_dev",)
MEMINFO_PROBES = ("meminfo",)
GAUGE_PROBES = ("mpstat", "sensors", "df")
BATTERY_PROBES = ("acpi", "upower", "sysfs")
PARSED_PROBES = NET_PROBES + MEMINFO_PROBES + GAUGE_PROBES + BATTERY_PROBES

MEMINFO_LINE = r"^([A-Za-z0-9_()]+):\s+([0-9]+)(?:\s+kB)?\s*$"
MPSTAT_LINE = r"\s([0-9]+\.[0-9]+)[\s\x00]?\z"
SENSORS_LINE = r"^\s+temp1_input:\s+\+*(-?[0-9]+\.[0-9])"
ACPI_LINE = r"^Battery\s+[0-9]+:\s*([^,]+?)\s*,\s*([0-9]+)%(?:\s*,\s*(.*?))?\s*$"
UPOWER_STATE = r"^\s*state:\s*(\S+)"
UPOWER_PERCENT = r"^\s*percentage:\s*([0-9]+)%"
SPINNER = "\r-\r  \r"
UPDATE_NOTICE = "A new version of"

ONECALL_SCHEMA = (
    "current struct<dt: bigint, sunrise: bigint, sunset: bigint, feels_like: double, "
    "weather: array<struct<main: string, description: string>>>, "
    "alerts array<struct<event: string, start: bigint, end: bigint>>"
)
CITY_SCHEMA = (
    "dt bigint, weather array<struct<main: string, description: string>>, "
    "main struct<temp: double>, wind struct<speed: double, deg: double>"
)
ALERTS_TYPE = "array<struct<event: string, start: bigint, end: bigint>>"


# ---------------------------------------------------------------- item builders

# An interface line of /proc/net/dev, whole: the text before the first colon,
# trimmed, non-empty and without '|' (the interface), then fields separated by
# white space of which the 1st (received bytes) and 9th (sent bytes) are integers.
NET_LINE = (r"(?m)^[^\S\n]*([^:\n|]*[^:\n|\s])[^\S\n]*:[^\S\n]*([+-]?[0-9]+)"
            r"(?:[^\S\n]+\S+){7}[^\S\n]+([+-]?[0-9]+)(?=[^\S\n]|$)")


def net_items(body: Column) -> Column:
    """array<struct<iface, rx_bytes, tx_bytes>> of the interface lines of /proc/net/dev.

    One multi-line pattern finds every interface line, so the body is scanned
    by the regular-expression engine three times (one per captured field)
    instead of being split and checked line by line in lambdas.
    """
    ifaces = F.regexp_extract_all(body, F.lit(NET_LINE), 1)
    rx = F.regexp_extract_all(body, F.lit(NET_LINE), 2)
    tx = F.regexp_extract_all(body, F.lit(NET_LINE), 3)
    zipped = F.arrays_zip(ifaces.alias("iface"), rx.alias("rx"), tx.alias("tx"))
    typed = F.transform(zipped, lambda z: F.struct(z["iface"].alias("iface"),
                                                   z["rx"].try_cast("bigint").alias("rx_bytes"),
                                                   z["tx"].try_cast("bigint").alias("tx_bytes")))
    return F.filter(typed, lambda x: x["rx_bytes"].isNotNull() & x["tx_bytes"].isNotNull())


def meminfo_items(body: Column) -> Column:
    """array<struct<key, kb>>: each ``Name: value [kB]`` line, first occurrence of a name only."""
    matched = F.transform(
        F.filter(lines(body), lambda l: l.rlike(MEMINFO_LINE)),
        lambda l: F.struct(F.regexp_extract(l, MEMINFO_LINE, 1).alias("key"),
                           F.regexp_extract(l, MEMINFO_LINE, 2).try_cast("bigint").alias("kb")))
    # One left-to-right fold keeps the first line of each name; lambdas only see
    # the fold's own values, so no line is matched twice.
    empty = F.array().cast("array<struct<key: string, kb: bigint>>")
    first = F.aggregate(matched, empty, lambda acc, x: F.when(
        F.exists(acc, lambda y: y["key"] == x["key"]), acc).otherwise(F.concat(acc, F.array(x))))
    return F.filter(first, lambda x: x["kb"].isNotNull())


def gauge_items(probe: Column, body: Column) -> Column:
    """array<struct<metric, value, detail>> with at most one element."""
    ls = lines(body)
    mp_line = first_match(ls, MPSTAT_LINE)
    mp = F.struct(F.lit("cpu_idle").alias("metric"),
                  F.regexp_extract(mp_line, MPSTAT_LINE, 1).try_cast("double").alias("value"),
                  F.lit(None).cast("string").alias("detail"))
    se_line = first_match(ls, SENSORS_LINE)
    se = F.struct(F.lit("temperature").alias("metric"),
                  F.regexp_extract(se_line, SENSORS_LINE, 1).try_cast("double").alias("value"),
                  F.lit(None).cast("string").alias("detail"))
    df_line = F.get(F.filter(ls, lambda l: l.contains("/")), 0)
    f = fields(df_line)
    used = F.regexp_replace(F.get(f, 4), "%$", "").try_cast("double")
    dfs = F.struct(F.lit("disk_used").alias("metric"), used.alias("value"),
                   F.get(f, 3).alias("detail"))
    item = (F.when(probe == "mpstat", mp).when(probe == "sensors", se)
             .when(probe == "df", dfs))
    return F.filter(F.array(item), lambda x: x.isNotNull() & x["value"].isNotNull())


def battery_items(probe: Column, body: Column) -> Column:
    """array<struct<unit_pos, state, pct, minutes_left>> for acpi, upower or sysfs text."""
    ls = lines(body)
    # acpi: one element per battery line; a body without any non-blank line is
    # a machine without battery and gives one all-null element.
    acpi_lines = F.filter(ls, lambda l: l.rlike(ACPI_LINE))

    def acpi_unit(l: Column, i: Column) -> Column:
        rest = F.regexp_extract(l, ACPI_LINE, 3)
        hh = F.regexp_extract(rest, r"([0-9]+):([0-9]+)", 1).try_cast("int")
        mm = F.regexp_extract(rest, r"([0-9]+):([0-9]+)", 2).try_cast("int")
        return F.struct(i.cast("int").alias("unit_pos"),
                        F.regexp_extract(l, ACPI_LINE, 1).alias("state"),
                        F.regexp_extract(l, ACPI_LINE, 2).try_cast("int").alias("pct"),
                        F.try_add(F.try_multiply(hh, F.lit(60)), mm).alias("minutes_left"))
    blank = ~F.exists(ls, lambda l: strip_ws(l) != "")
    no_battery = F.array(F.struct(F.lit(None).cast("int").alias("unit_pos"),
                                  F.lit(None).cast("string").alias("state"),
                                  F.lit(None).cast("int").alias("pct"),
                                  F.lit(None).cast("int").alias("minutes_left")))
    acpi = F.when(blank, no_battery).otherwise(
        F.filter(F.transform(acpi_lines, acpi_unit), lambda u: u["pct"].isNotNull()))
    # upower: a state line and a percentage line, any spacing.
    st = F.lower(F.regexp_extract(first_match(ls, UPOWER_STATE), UPOWER_STATE, 1))
    pc = F.regexp_extract(first_match(ls, UPOWER_PERCENT), UPOWER_PERCENT, 1).try_cast("int")
    upower = F.when(st.isNotNull() & pc.isNotNull(), F.array(F.struct(
        F.lit(0).alias("unit_pos"), st.alias("state"), pc.alias("pct"),
        F.lit(None).cast("int").alias("minutes_left"))))
    # sysfs: capacity (a non-negative integer) then status.
    l1 = strip_ws(F.get(ls, 0))
    l2 = strip_ws(F.get(ls, 1))
    cap = F.when(l1.rlike("^[0-9]+$"), l1.try_cast("int"))
    sysfs = F.when(cap.isNotNull() & l2.isNotNull() & (l2 != ""), F.array(F.struct(
        F.lit(0).alias("unit_pos"), l2.alias("state"), cap.alias("pct"),
        F.lit(None).cast("int").alias("minutes_left"))))
    empty = F.array().cast("array<struct<unit_pos: int, state: string, pct: int, minutes_left: int>>")
    out = (F.when(probe == "acpi", acpi).when(probe == "upower", upower)
            .when(probe == "sysfs", sysfs))
    return F.coalesce(out, empty)


def _weather_parsed(kind: Column, body: Column) -> Column:
    """struct of the typed observation, or null when the reply is unusable."""
    oc = F.from_json(body, ONECALL_SCHEMA)
    ct = F.from_json(body, CITY_SCHEMA)
    oc_w = F.get(oc["current"]["weather"], 0)
    ct_w = F.get(ct["weather"], 0)
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("bigint")
    onecall = F.struct(
        oc_w["main"].alias("condition"), oc_w["description"].alias("description"),
        oc["current"]["feels_like"].alias("temp_c"), oc["current"]["dt"].alias("observed"),
        oc["current"]["sunrise"].alias("sunrise"), oc["current"]["sunset"].alias("sunset"),
        null_d.alias("wind_deg"), null_d.alias("wind_ms"),
        oc["alerts"].cast(ALERTS_TYPE).alias("alerts"))
    city = F.struct(
        ct_w["main"].alias("condition"), ct_w["description"].alias("description"),
        ct["main"]["temp"].alias("temp_c"), ct["dt"].alias("observed"),
        null_l.alias("sunrise"), null_l.alias("sunset"),
        ct["wind"]["deg"].alias("wind_deg"), ct["wind"]["speed"].alias("wind_ms"),
        F.lit(None).cast(ALERTS_TYPE).alias("alerts"))
    return (F.when((kind == "onecall") & oc["current"]["dt"].isNotNull(), onecall)
             .when((kind == "city") & ct["dt"].isNotNull(), city))


# ---------------------------------------------------------------- operators

def _captures_of(captures: DataFrame, probes) -> DataFrame:
    return captures.filter(F.col("probe").isin(list(probes)) & F.col("body").isNotNull())


def net_counter_parse(captures: DataFrame, distinct: bool = True, extra=()) -> DataFrame:
    """One row per interface line of each ``net_dev`` capture: received and sent byte counters.

    The text after the first colon is split on white space, so a counter that
    touches the colon (``enp0s25:202027121 ...``) reads correctly.  Counters are
    returned as read; resets are handled by ``counter_rate``.  With
    ``distinct=False`` repeated deliveries are kept, for consumers that drop
    them in their own shuffle (``counter_rate`` does, in its window).
    """
    out = (_captures_of(captures, NET_PROBES)
           .select("capture_id", "host_id", "ts", *extra, F.explode(net_items(F.col("body"))).alias("i"))
           .select("capture_id", "host_id", "ts", *extra, "i.iface", "i.rx_bytes", "i.tx_bytes"))
    return out.distinct() if distinct else out


def meminfo_parse(captures: DataFrame) -> DataFrame:
    """One row per ``Name: value kB`` line of each ``meminfo`` capture (first line of a name wins)."""
    return (_captures_of(captures, MEMINFO_PROBES)
            .select("capture_id", "host_id", "ts", F.explode(meminfo_items(F.col("body"))).alias("i"))
            .select("capture_id", "host_id", "ts", "i.key", "i.kb")
            .distinct())


def gauge_parse(captures: DataFrame, distinct: bool = True, extra=()) -> DataFrame:
    """CPU idle (``mpstat``), chip temperature (``sensors``, cut to one decimal) and root
    disk use (``df``, with the available-space text as ``detail``): one value per capture.

    ``extra`` names capture columns to carry along (e.g. ``received_at``);
    ``distinct=False`` keeps repeated deliveries (for streams, whose consumers
    are insensitive to copies).
    """
    out = (_captures_of(captures, GAUGE_PROBES)
           .select("capture_id", "host_id", "ts", *extra,
                   F.explode(gauge_items(F.col("probe"), F.col("body"))).alias("i"))
           .select("capture_id", "host_id", "ts", *extra, "i.metric", "i.value", "i.detail"))
    return out.distinct() if distinct else out


def battery_parse(captures: DataFrame, distinct: bool = True, extra=()) -> DataFrame:
    """acpi, upower and sysfs battery reports as one table of units.

    An ``acpi`` report without any battery line is a machine without battery:
    one row with null ``unit_pos``, ``state``, ``pct`` and ``minutes_left``.
    """
    out = (_captures_of(captures, BATTERY_PROBES)
           .select("capture_id", "host_id", "ts", *extra, F.col("probe").alias("format"),
                   F.explode(battery_items(F.col("probe"), F.col("body"))).alias("i"))
           .select("capture_id", "host_id", "ts", *extra, "format", "i.unit_pos", "i.state", "i.pct",
                   "i.minutes_left"))
    return out.distinct() if distinct else out


def weather_parse(replies: DataFrame) -> DataFrame:
    """Archived weather replies of both shapes (``onecall``, ``city``) as typed observations.

    One ``from_json`` per reply with a fixed, narrow schema; only element 0 of
    ``weather`` is read.  Replies without an observation time give no row.
    """
    # Exploding a one-element array parses each body once; a plain alias would be
    # inlined by the optimizer into every field read below.
    parsed = F.filter(F.array(_weather_parsed(F.col("kind"), F.col("body"))), lambda w: w.isNotNull())
    return (replies
            .select("reply_id", "site_id", "fetched_at", F.col("kind").alias("shape"),
                    F.explode(parsed).alias("w"))
            .select("reply_id", "site_id", "fetched_at", "shape", "w.*")
            .distinct())


def capture_yields(probe: Column, body: Column) -> Column:
    """True when the capture's parser returns at least one row for it."""
    return (F.when(probe.isin(*NET_PROBES), F.size(net_items(body)) > 0)
             .when(probe.isin(*MEMINFO_PROBES), F.size(meminfo_items(body)) > 0)
             .when(probe.isin(*GAUGE_PROBES), F.size(gauge_items(probe, body)) > 0)
             .when(probe.isin(*BATTERY_PROBES), F.size(battery_items(probe, body)) > 0))


def rejected_captures(captures: DataFrame) -> DataFrame:
    """Captures of parsed probes that give no row: null body, junk or unexpected text."""
    c = captures.filter(F.col("probe").isin(list(PARSED_PROBES)))
    reason = F.when(F.col("body").isNull(), F.lit("null_body")).when(
        ~capture_yields(F.col("probe"), F.col("body")), F.lit("unparsed"))
    return (c.select(F.lit("captures").alias("source"), F.col("capture_id").alias("record_id"),
                     F.col("host_id").alias("owner_id"), "ts", "probe", reason.alias("reason"))
             .filter(F.col("reason").isNotNull())
             .distinct())


def rejected_replies(replies: DataFrame) -> DataFrame:
    """Weather replies without a usable observation."""
    reason = F.when(F.col("body").isNull(), F.lit("null_body")).when(
        _weather_parsed(F.col("kind"), F.col("body")).isNull(), F.lit("unparsed"))
    return (replies.select(F.lit("weather_replies").alias("source"),
                           F.col("reply_id").alias("record_id"),
                           F.col("site_id").alias("owner_id"), F.col("fetched_at").alias("ts"),
                           F.col("kind").alias("probe"), reason.alias("reason"))
                   .filter(F.col("reason").isNotNull())
                   .distinct())


def rejected_records(captures: DataFrame, replies: DataFrame) -> DataFrame:
    """Quarantine: every capture or reply that its parser cannot use, with a reason."""
    return rejected_captures(captures).unionByName(rejected_replies(replies))


def link_status(captures: DataFrame) -> DataFrame:
    """VPN client status per capture: connected, disconnected, error or unknown,
    and whether the client announced a pending update."""
    text = F.replace(F.coalesce(F.col("body"), F.lit("")), F.lit(SPINNER), F.lit(""))
    ls = lines(text)
    l1 = F.get(ls, 0)
    l2 = F.get(ls, 1)
    notice = F.coalesce(l1.startswith(UPDATE_NOTICE), F.lit(False))
    judged_2 = (F.when(l2 == "Status: Connected", "connected")
                 .when(l2 == "Status: Disconnected", "disconnected").otherwise("unknown"))
    judged_1 = (F.when(l1 == "Status: Connected", "connected")
                 .when(l1 == "Status: Disconnected", "disconnected")
                 .when(l1.contains("/") | l1.contains("\\"), "error").otherwise("unknown"))
    return (captures.filter(F.col("probe") == "vpn")
            .select("capture_id", "host_id", "ts",
                    F.when(notice, judged_2).otherwise(judged_1).alias("status"),
                    notice.alias("update_available"))
            .distinct())
