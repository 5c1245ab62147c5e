"""Health measures: CPU, temperature, disk, memory and battery, with alert bands.

Per-capture roll-ups (memory totals, multi-battery ``acpi`` reports) work on
the parsed item arrays of one capture, so they need no shuffle; the grouped
forms that take long rows are kept for callers that hold those rows already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbar.functions.bands import band, count_passed, two_level
from fleetbar.operators import parse

GIB_KB = 1024.0 * 1024.0

# Default thresholds of the status bar: (warn, crit) for CPU use and chip
# temperature; the low-space mark, in percent free, for the root disk.
DEFAULT_THRESHOLDS = {"cpu": (50.0, 80.0), "temperature": (70.0, 90.0), "disk_free": 10.0}

UNIT_FIELDS = "array<struct<unit_pos: int, state: string, pct: int, minutes_left: int>>"


# ------------------------------------------------------------------ gauges

def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def gauge_reading(raw_metric: Column, raw_value: Column, cpu=None, temperature=None,
                  disk_low=None) -> tuple[Column, Column, Column, Column]:
    """(metric, value, band, urgent) of one parsed gauge (``cpu_idle``, ``temperature``,
    ``disk_used``), judged by the thresholds given (Columns or numbers; defaults
    are the status-bar defaults).  The urgent test comes before the warning test
    and 0 is a valid threshold."""
    cw, cc = [_lit(x) for x in (cpu or DEFAULT_THRESHOLDS["cpu"])]
    tw, tc = [_lit(x) for x in (temperature or DEFAULT_THRESHOLDS["temperature"])]
    low = _lit(DEFAULT_THRESHOLDS["disk_free"] if disk_low is None else disk_low)
    metric = (F.when(raw_metric == "cpu_idle", "cpu").when(raw_metric == "temperature", "temperature")
               .when(raw_metric == "disk_used", "disk_free"))
    value = F.when(raw_metric.isin("cpu_idle", "disk_used"), 100 - raw_value).otherwise(raw_value)
    b = (F.when(raw_metric == "cpu_idle", two_level(value, cw, cc))
          .when(raw_metric == "temperature", two_level(value, tw, tc))
          .when(raw_metric == "disk_used", F.when(value < low, 0).otherwise(1))).cast("int")
    urgent = (raw_metric != "disk_used") & (b == 2)
    return metric, value, b, urgent


def judge_gauges(gauges: DataFrame, cpu=None, temperature=None, disk_low=None, extra=()) -> DataFrame:
    """CPU idle, temperature and disk use as readings, judged by the given thresholds
    (see ``gauge_reading``)."""
    metric, value, b, urgent = gauge_reading(F.col("metric"), F.col("value"), cpu, temperature, disk_low)
    return gauges.select("capture_id", "host_id", "ts", *extra, metric.alias("metric"), value.alias("value"),
                         b.alias("band"), urgent.alias("urgent"))


def gauge_alerts(gauges: DataFrame, thresholds: dict | None = None, extra=()) -> DataFrame:
    """Readings for ``cpu`` (100 minus idle), ``temperature`` and ``disk_free`` (100 minus
    used) with warning bands and urgent flags.  ``thresholds`` may replace
    ``{"cpu": (warn, crit), "temperature": (warn, crit), "disk_free": low}``."""
    t = dict(DEFAULT_THRESHOLDS)
    t.update(thresholds or {})
    return judge_gauges(gauges, t["cpu"], t["temperature"], t["disk_free"], extra)


# ------------------------------------------------------------------ memory

def memory_figures(total_kb: Column, free_kb: Column) -> list[Column]:
    """total/used/free in GiB, percent used (0 for a zero total) and memory band."""
    used = total_kb - free_kb
    pct = F.when(total_kb > 0, used / total_kb * 100).otherwise(F.lit(0.0))
    return [(total_kb / GIB_KB).alias("total_gib"), (used / GIB_KB).alias("used_gib"),
            (free_kb / GIB_KB).alias("free_gib"), pct.alias("pct"), band(pct, "memory").alias("band")]


def kb_of(items: Column, key: str) -> Column:
    """Sum of the values of ``key`` in a meminfo item array (0 when absent), as a double so that it never overflows."""
    return F.aggregate(F.filter(items, lambda x: x["key"] == key), F.lit(0.0), lambda acc, x: acc + x["kb"].cast("double"))


def meminfo_totals(captures: DataFrame, distinct: bool = True, extra=()) -> DataFrame:
    """One row per parseable meminfo capture with the kB figures memory and swap use need."""
    # Exploding a one-element array materialises the parsed items once; a plain
    # alias would be inlined by the optimizer into every use below.
    items = F.filter(F.array(parse.meminfo_items(F.col("body"))), lambda a: F.size(a) > 0)
    out = (captures.filter((F.col("probe") == "meminfo") & F.col("body").isNotNull())
                   .select("capture_id", "host_id", "ts", *extra, F.explode(items).alias("items"))
                   .select("capture_id", "host_id", "ts", *extra,
                           *[kb_of(F.col("items"), k).alias(k) for k in
                             ("MemTotal", "MemFree", "Buffers", "Cached", "SwapTotal", "SwapFree")]))
    return out.distinct() if distinct else out


def usage_from_totals(totals: DataFrame, kind: str | Column = "mem", keep=()) -> DataFrame:
    """Memory (``mem``: free = MemFree + Buffers + Cached) or swap use from ``meminfo_totals``;
    ``keep`` names extra columns to carry through."""
    k = F.lit(kind) if isinstance(kind, str) else kind
    swap = k == "swap"
    total = F.when(swap, F.col("SwapTotal")).otherwise(F.col("MemTotal"))
    free = F.when(swap, F.col("SwapFree")).otherwise(
        F.col("MemFree") + F.col("Buffers") + F.col("Cached"))
    return totals.select("capture_id", "host_id", "ts", *keep, *memory_figures(total, free))


def memory_usage(meminfo: DataFrame, kind: str = "mem") -> DataFrame:
    """Memory or swap use per capture from long ``meminfo_parse`` rows (missing keys count 0)."""
    if kind not in ("mem", "swap"):
        raise ValueError("kind must be 'mem' or 'swap'")
    keys = ("SwapTotal", "SwapFree") if kind == "swap" else ("MemTotal", "MemFree", "Buffers", "Cached")
    sums = [F.coalesce(F.sum(F.when(F.col("key") == k, F.col("kb").cast("double"))), F.lit(0.0)).alias(k) for k in keys]
    totals = meminfo.groupBy("capture_id", "host_id", "ts").agg(*sums)
    for k in ("MemTotal", "MemFree", "Buffers", "Cached", "SwapTotal", "SwapFree"):
        if k not in keys:
            totals = totals.withColumn(k, F.lit(0.0))
    return usage_from_totals(totals, kind)


# ------------------------------------------------------------------ batteries

def rollup_units(units: Column) -> Column:
    """One charge level, state and time left from the ordered units of an acpi report."""
    first = F.get(units, 0)
    has = first["unit_pos"].isNotNull()
    charged = F.filter(units, lambda u: u["pct"] > 0)
    total = F.aggregate(charged, F.lit(0).cast("bigint"), lambda acc, u: acc + u["pct"])
    pct = F.when(F.size(charged) > 0, F.floor(total / F.size(charged)).cast("int")).otherwise(F.lit(0))
    s = first["state"]
    state = (F.when(s == "Discharging", "discharging").when(s == "Full", "full")
              .when(s == "Unknown", "unknown").otherwise("charging"))
    minutes = F.get(F.filter(units, lambda u: u["minutes_left"].isNotNull()), 0)["minutes_left"]
    minutes = F.when(state.isin("full", "unknown"), F.lit(None).cast("int")).otherwise(minutes)
    null_i = F.lit(None).cast("int")
    return F.struct(
        has.alias("has_battery"),
        F.when(has, pct).alias("pct"),
        F.when(has, state).alias("state"),
        F.when(has, minutes).otherwise(null_i).alias("minutes_left"),
        F.when(has, band(pct, "battery_decile")).alias("band"),
        (has & (pct < 10)).alias("urgent"))


def battery_rollup_of_captures(captures: DataFrame, distinct: bool = True, extra=()) -> DataFrame:
    """``battery_rollup`` straight from ``acpi`` captures, with no shuffle but the de-duplication."""
    units = F.filter(F.array(parse.battery_items(F.col("probe"), F.col("body"))), lambda a: F.size(a) > 0)
    out = (captures.filter((F.col("probe") == "acpi") & F.col("body").isNotNull())
                   .select("capture_id", "host_id", "ts", *extra, F.explode(units).alias("units"))
                   .select("capture_id", "host_id", "ts", *extra, rollup_units(F.col("units")).alias("r"))
                   .select("capture_id", "host_id", "ts", *extra, "r.*"))
    return out.distinct() if distinct else out


def battery_rollup(batteries: DataFrame) -> DataFrame:
    """One reading per ``acpi`` report from its battery rows: truncated mean of the units
    above 0% (0 when none), the first unit's state, band and urgency (below 10%)."""
    units = F.array_sort(F.collect_list(F.struct("unit_pos", "state", "pct", "minutes_left")))
    return (batteries.filter(F.col("format") == "acpi")
                     .groupBy("capture_id", "host_id", "ts")
                     .agg(units.alias("units"))
                     .select("capture_id", "host_id", "ts", rollup_units(F.col("units")).alias("r"))
                     .select("capture_id", "host_id", "ts", "r.*"))


def adapter_states(captures: DataFrame) -> DataFrame:
    """The AC adapter reading per host and poll time (smallest capture_id when several)."""
    word = F.regexp_extract(F.col("body"), r":\s*(\S+)", 1)
    return (captures.filter(F.col("probe") == "ac")
                    .select("host_id", "ts", "capture_id",
                            F.when(word != "", word).alias("adapter"))
                    .groupBy("host_id", "ts")
                    .agg(F.min_by("adapter", "capture_id").alias("adapter")))


def discharge_alerts(batteries: DataFrame, captures: DataFrame) -> DataFrame:
    """Classify ``upower`` reports; an unknown state takes its direction from the adapter
    of the same poll.  Bands and urgency (below 5%) apply only when the battery
    itself reports discharging: the adapter fallback never raises an alert."""
    up = batteries.filter(F.col("format") == "upower")
    j = up.join(adapter_states(captures), ["host_id", "ts"], "left")
    s = F.col("state")
    direction = (F.when(s == "discharging", "discharging").when(s == "charging", "charging")
                  .when((s == "unknown") & (F.col("adapter") == "on-line"), "charging")
                  .when((s == "unknown") & (F.col("adapter") == "off-line"), "discharging"))
    discharging = F.coalesce(s == "discharging", F.lit(False))
    return j.select("capture_id", "host_id", "ts", "pct", "state", direction.alias("direction"),
                    band(F.col("pct"), "battery_level").alias("level"),
                    F.when(discharging, band(F.col("pct"), "battery_discharge")).alias("band"),
                    (discharging & F.coalesce(F.col("pct") < 5, F.lit(False))).alias("urgent"))


def sysfs_band(pct: Column) -> Column:
    return band(pct, "battery_quintile")


SINGLE_CAPTURE_PROBES = ("mpstat", "sensors", "df", "meminfo", "acpi", "sysfs")


def capture_measures(captures: DataFrame, probes=SINGLE_CAPTURE_PROBES, extra=()) -> DataFrame:
    """Per capture of ``probes``, its parsed measures as scalar columns: the gauge
    (``g_metric``, ``g_value``, ``detail``), the memory figures in kB and the
    battery roll-up (``roll``) or sysfs capacity and status.

    Two generators act as materialisation points: the first computes each
    capture's parsed items once (text parsing), the second derives the scalar
    measures from them once, so later expressions that read a measure several
    times never repeat the parsing or the array folds.  Captures that give no
    measure are dropped.
    """
    probe, body = F.col("probe"), F.col("body")
    parsed = F.struct(
        F.when(probe.isin(*parse.GAUGE_PROBES), F.get(parse.gauge_items(probe, body), 0)).alias("g"),
        F.when(probe == "meminfo", parse.meminfo_items(body)).alias("m"),
        F.when(probe.isin("acpi", "sysfs"), parse.battery_items(probe, body)).alias("b"))
    staged = (captures.filter(probe.isin(*probes) & body.isNotNull())
                      .select("capture_id", "host_id", "ts", *extra, "probe", F.explode(F.array(parsed)).alias("p")))
    g, m, units = F.col("p")["g"], F.col("p")["m"], F.col("p")["b"]
    first_unit = F.get(units, 0)
    measures = F.struct(
        g["metric"].alias("g_metric"), g["value"].alias("g_value"), g["detail"].alias("detail"),
        (F.size(m) > 0).alias("has_mem"),
        *[kb_of(m, k).alias(k) for k in ("MemTotal", "MemFree", "Buffers", "Cached", "SwapTotal", "SwapFree")],
        (F.size(units) > 0).alias("has_units"),
        F.when(probe == "acpi", rollup_units(units)).alias("roll"),
        first_unit["pct"].alias("cap"), first_unit["state"].alias("cap_state"))
    keep = F.col("g_metric").isNotNull() | F.col("has_mem") | F.col("has_units")
    return (staged.select("capture_id", "host_id", "ts", *extra, "probe", F.explode(F.array(measures)).alias("q"))
                  .select("capture_id", "host_id", "ts", *extra, "probe", "q.*")
                  .filter(keep))


def capture_readings(captures: DataFrame, distinct: bool = True, extra=()) -> DataFrame:
    """The readings that each depend on one capture alone -- CPU, temperature, disk,
    memory, acpi and sysfs batteries -- in one pass over the captures (see
    ``capture_measures``); repeated deliveries are removed from the narrow
    reading rows.  Row-local, so it also runs unchanged on a stream.
    """
    q = capture_measures(captures, extra=extra)
    probe = F.col("probe")
    g_metric, g_value, g_band, g_urgent = gauge_reading(F.col("g_metric"), F.col("g_value"))
    total = F.col("MemTotal")
    free = F.col("MemFree") + F.col("Buffers") + F.col("Cached")
    mem_pct = F.when(total > 0, (total - free) / total * 100).otherwise(F.lit(0.0))
    roll, cap = F.col("roll"), F.col("cap")
    is_gauge = F.col("g_metric").isNotNull()
    metric = (F.when(is_gauge, g_metric).when(probe == "meminfo", "memory")
               .when(probe == "acpi", F.when(roll["has_battery"], "battery")).when(probe == "sysfs", "battery"))
    value = (F.when(is_gauge, g_value).when(probe == "meminfo", mem_pct)
              .when(probe == "acpi", roll["pct"].cast("double")).when(probe == "sysfs", cap.cast("double")))
    b = (F.when(is_gauge, g_band).when(probe == "meminfo", band(mem_pct, "memory"))
          .when(probe == "acpi", roll["band"]).when(probe == "sysfs", sysfs_band(cap)))
    urgent = F.when(is_gauge, g_urgent).when(probe == "acpi", roll["urgent"]).otherwise(F.lit(False))
    out = (q.select("capture_id", "host_id", "ts", *extra, metric.alias("metric"), value.alias("value"),
                    b.cast("int").alias("band"), urgent.cast("boolean").alias("urgent"))
            .filter(F.col("metric").isNotNull()))
    return out.distinct() if distinct else out


# ------------------------------------------------------------------ all scales

def band_classify(gauges: DataFrame, memory: DataFrame, rollup: DataFrame,
                  batteries: DataFrame) -> DataFrame:
    """Every parsed measure placed on each fixed scale that applies to it:
    one row per (capture, scale)."""
    def rows(df: DataFrame, measure: Column, scales) -> DataFrame:
        d = df.select("capture_id", "host_id", "ts", measure.cast("double").alias("measure"))
        d = d.withColumn("scale", F.explode(F.array(*[F.lit(s) for s in scales])))
        b = None
        for s in scales:
            b = (F.when(F.col("scale") == s, band(F.col("measure"), s)) if b is None
                 else b.when(F.col("scale") == s, band(F.col("measure"), s)))
        return d.select("capture_id", "host_id", "ts", "scale", "measure", b.cast("int").alias("band"))
    m = F.col("metric")
    parts = [
        rows(gauges.filter(m == "cpu_idle"), 100 - F.col("value"), ["cpu"]),
        rows(gauges.filter(m == "temperature"), F.col("value"), ["temperature", "temperature_level"]),
        rows(gauges.filter(m == "disk_used"), 100 - F.col("value"), ["disk_free"]),
        rows(memory, F.col("pct"), ["memory"]),
        rows(rollup, F.col("pct"), ["battery_decile"]),
        rows(batteries.filter(F.col("format") == "upower"), F.col("pct"),
             ["battery_level", "battery_discharge"]),
        rows(batteries.filter(F.col("format") == "sysfs"), F.col("pct"), ["battery_quintile"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "DEFAULT_THRESHOLDS", "judge_gauges", "gauge_alerts", "meminfo_totals", "usage_from_totals",
    "memory_usage", "memory_figures", "rollup_units", "battery_rollup", "battery_rollup_of_captures",
    "adapter_states", "discharge_alerts", "sysfs_band", "band_classify", "count_passed", "gauge_reading",
    "kb_of", "capture_measures", "capture_readings",
]
