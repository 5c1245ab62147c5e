"""Network counters: reset-aware rates, the primary interface, and traffic roll-ups.

Byte counters are cumulative and restart after reboots or wrap at 2^32, so a
rate is the difference from the previous sample of the same host and
interface, and a pair where either counter went down contributes nothing (the
later sample still becomes the next baseline).  The previous sample comes from
``with_previous``, which splits each host's series by hour so a gateway host
with a large share of all samples does not serialise on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbar.functions.sequence import running_sums, with_previous
from fleetbar.functions.text import fields, first_match, lines
from fleetbar.functions.units import DEFAULT_UNIT, unit_bytes

KEYS = ["host_id", "iface"]
ORDER = ["ts", "capture_id"]


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def counter_pairs(counters: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every sample with its predecessor's counters: adds ``elapsed_s``, ``rx_delta``,
    ``tx_delta`` and ``has_previous``.  Repeated deliveries are dropped."""
    seq = with_previous(counters, KEYS, ORDER, ["ts", "rx_bytes", "tx_bytes"],
                        bucket_seconds=bucket_seconds, drop_copies=True)
    return (seq.withColumn("elapsed_s", (_micros("ts") - _micros("prev_ts")) / F.lit(1e6))
               .withColumn("rx_delta", F.try_subtract("rx_bytes", "prev_rx_bytes"))
               .withColumn("tx_delta", F.try_subtract("tx_bytes", "prev_tx_bytes")))


def counter_deltas(counters: DataFrame, keep_zero_elapsed: bool = False,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Consecutive-sample pairs that count: not a key's first sample, no counter
    went down, and (unless ``keep_zero_elapsed``) some time elapsed."""
    pairs = counter_pairs(counters, bucket_seconds)
    ok = F.col("has_previous") & (F.col("rx_delta") >= 0) & (F.col("tx_delta") >= 0)
    if not keep_zero_elapsed:
        ok = ok & (F.col("elapsed_s") > 0)
    return pairs.filter(ok)


def rates_from_deltas(deltas: DataFrame, per_unit: Column, interval_s: float | None = None) -> DataFrame:
    divisor = F.lit(float(interval_s)) if interval_s is not None else F.col("elapsed_s")
    rx = F.col("rx_delta") / per_unit / divisor
    tx = F.col("tx_delta") / per_unit / divisor
    return deltas.select("capture_id", "host_id", "iface", "ts", "elapsed_s",
                         rx.alias("rx_rate"), tx.alias("tx_rate"), (rx + tx).alias("total_rate"))


def counter_rate(counters: DataFrame, unit: str = DEFAULT_UNIT, interval_s: float | None = None,
                 bucket_seconds: int = 3600) -> DataFrame:
    """Receive, send and total rate per host and interface, in ``unit`` per second.

    The divisor is the elapsed time between the two samples, or ``interval_s``
    when given (zero-elapsed pairs are then kept).  Zero rates are kept.
    """
    per_unit = F.lit(unit_bytes(unit))
    deltas = counter_deltas(counters, keep_zero_elapsed=interval_s is not None,
                            bucket_seconds=bucket_seconds)
    return rates_from_deltas(deltas, per_unit, interval_s)


def default_route_iface(body: Column) -> Column:
    """Field 5 of the first ``default via`` line of ``ip route`` output (null if none)."""
    line = first_match(lines(body), r"^default via")
    return F.get(fields(line), 4)


def route_interfaces(captures: DataFrame) -> DataFrame:
    """Route captures with their default interface (null when they have none)."""
    return (captures.filter((F.col("probe") == "routes") & F.col("body").isNotNull())
                    .select("capture_id", "host_id", "ts",
                            default_route_iface(F.col("body")).alias("iface")))


def primary_interfaces(captures: DataFrame) -> DataFrame:
    """One row per host: the default interface of its earliest route capture that has one."""
    r = route_interfaces(captures).filter(F.col("iface").isNotNull())
    return (r.groupBy("host_id")
             .agg(F.min_by("iface", F.struct("ts", "capture_id")).alias("iface")))


def primary_interface(counters: DataFrame, captures: DataFrame, iface: str | None = None) -> DataFrame:
    """Keep only each host's primary-interface counter rows.

    Without ``iface`` the primary interface is chosen once per host, from its
    earliest route capture with a default route; hosts without one drop out.
    """
    if iface is not None:
        return counters.filter(F.col("iface") == iface)
    return counters.join(primary_interfaces(captures), ["host_id", "iface"], "left_semi")


def primary_interface_history(captures: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Each host's first route capture and every capture whose default interface differs
    (null-safe) from the previous capture's."""
    r = route_interfaces(captures)
    seq = with_previous(r, ["host_id"], ORDER, ["iface"], bucket_seconds=bucket_seconds,
                        drop_copies=True)
    changed = ~F.col("has_previous") | ~F.col("iface").eqNullSafe(F.col("prev_iface"))
    return (seq.filter(changed)
               .select("host_id", "ts", "capture_id", "iface",
                       F.col("prev_iface").alias("previous_iface")))


def interface_inventory(counters: DataFrame) -> DataFrame:
    """Interfaces each host has reported, with first and last sighting and sample count.

    ``counters`` must hold each (capture_id, iface) once, as ``net_counter_parse`` returns it.
    """
    return (counters.groupBy("host_id", "iface")
                    .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                         F.count(F.lit(1)).alias("samples")))


def counter_resets(counters: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """How often each host's interface counters went backwards (reboot or wrap)."""
    pairs = counter_pairs(counters, bucket_seconds)
    reset = F.col("has_previous") & ((F.col("rx_delta") < 0) | (F.col("tx_delta") < 0))
    return (pairs.groupBy("host_id", "iface")
                 .agg(F.count(F.lit(1)).alias("samples"),
                      F.count(F.when(reset, 1)).alias("resets"),
                      F.max(F.when(reset, F.col("ts"))).alias("last_reset_at")))


def reset_aware_daily_bytes(counters: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Bytes received and sent per host, interface and UTC day, summed over valid pairs only."""
    d = counter_deltas(counters, bucket_seconds=bucket_seconds)
    return (d.groupBy("host_id", "iface", F.to_date("ts").alias("day"))
             .agg(F.sum("rx_delta").alias("rx_bytes"), F.sum("tx_delta").alias("tx_bytes"),
                  F.count(F.lit(1)).alias("intervals")))


def interface_rate_peaks(counters: DataFrame, window_s: int = 3, unit: str = DEFAULT_UNIT,
                         bucket_seconds: int = 3600) -> DataFrame:
    """The busiest ``window_s``-second windows per host, interface and UTC day, for
    receiving and for sending, in ``unit`` per second.

    A pair's bytes are spread evenly over the time between its samples.  Only the
    windows at its two ends can also hold bytes of other pairs; all those between
    are equally busy, so one for each day stands for them, however long the gap.
    ``window_s`` must divide a day.  The earliest of equally busy windows is named.
    """
    width, per_day = window_s * 1_000_000, 86400 // window_s
    first, last = F.floor(F.col("a") / width), F.floor((F.col("b") - 1) / width)
    inner = F.transform(F.sequence(F.floor(F.col("first") / per_day), F.floor(F.col("last") / per_day)),
                        lambda day: F.greatest(F.col("first") + 1, day * per_day))
    windows = F.array_distinct(F.concat(F.array("first", "last"), F.filter(inner, lambda w: w < F.col("last"))))
    start = F.col("window") * width
    share = (F.least("b", start + width) - F.greatest("a", start)) / (F.col("b") - F.col("a"))
    busy = (counter_deltas(counters, bucket_seconds=bucket_seconds)
            .select(*KEYS, _micros("prev_ts").alias("a"), _micros("ts").alias("b"), "rx_delta", "tx_delta")
            .select("*", first.alias("first"), last.alias("last"))
            .select("*", F.explode(windows).alias("window"))
            .groupBy(*KEYS, "window").agg(F.sum(F.col("rx_delta") * share).alias("rx"), F.sum(F.col("tx_delta") * share).alias("tx")))
    peak = {c: F.max(F.struct(F.col(c).alias("bytes"), (-F.col("window")).alias("w"))).alias(c) for c in ("rx", "tx")}
    columns = []
    for c in ("rx", "tx"):
        columns += [(F.col(c)["bytes"] / window_s / unit_bytes(unit)).alias(f"peak_{c}_rate"),
                    F.timestamp_micros(-F.col(c)["w"] * width).alias(f"peak_{c}_at")]
    return (busy.groupBy(*KEYS, F.date_from_unix_date(F.floor(F.col("window") / per_day).cast("int")).alias("day"))
                .agg(peak["rx"], peak["tx"]).select(*KEYS, "day", *columns))


def top_talkers_daily(counters: DataFrame, top: int = 10, bucket_seconds: int = 3600) -> DataFrame:
    """The ``top`` hosts by bytes moved per UTC day, over all interfaces but loopback."""
    d = counter_deltas(counters.filter(F.col("iface") != "lo"), bucket_seconds=bucket_seconds)
    per_host = (d.groupBy(F.to_date("ts").alias("day"), "host_id")
                 .agg(F.sum(F.col("rx_delta") + F.col("tx_delta")).alias("total_bytes")))
    w = Window.partitionBy("day").orderBy(F.col("total_bytes").desc(), F.col("host_id").asc())
    return (per_host.withColumn("rank", F.row_number().over(w))
                    .filter(F.col("rank") <= top)
                    .select("day", F.col("rank").cast("int"), "host_id", "total_bytes"))


def hourly_site_traffic(primary_counters: DataFrame, hosts: DataFrame,
                        bucket_seconds: int = 3600) -> DataFrame:
    """Bytes per site and UTC hour on hosts' primary interfaces, reset-aware.

    Deltas are first summed per host and hour, so the join to ``hosts`` sees one
    row per host-hour rather than one per sample.
    """
    d = counter_deltas(primary_counters, bucket_seconds=bucket_seconds)
    per_host = (d.groupBy("host_id", F.date_trunc("hour", "ts").alias("hour"))
                 .agg(F.sum("rx_delta").alias("rx_bytes"), F.sum("tx_delta").alias("tx_bytes")))
    sited = hosts.filter(F.col("site_id").isNotNull()).select("host_id", "site_id")
    return (per_host.join(sited, "host_id")
                    .groupBy("site_id", "hour")
                    .agg(F.count(F.lit(1)).alias("hosts"), F.sum("rx_bytes").alias("rx_bytes"),
                         F.sum("tx_bytes").alias("tx_bytes")))


def site_peak_load(primary_counters: DataFrame, hosts: DataFrame, unit: str = DEFAULT_UNIT,
                   bucket_seconds: int = 3600) -> DataFrame:
    """The highest combined receive and send rates that each site's hosts had at one
    moment, in ``unit`` per second, with such a moment and the number of hosts.

    A rate holds from its earlier sample up to its later one, so a site's load only
    changes where a rate starts or ends.  Changes at the same instant are summed
    first; running sums per site and time bucket, each on top of the changes before
    the bucket, then give the load.  They add whole billionths of a byte, so that
    rates cancel exactly when they end, in whatever order Spark adds them.
    """
    deltas = counter_deltas(primary_counters, bucket_seconds=bucket_seconds)
    sited = hosts.filter(F.col("site_id").isNotNull()).select("host_id", "site_id")
    exact = {c: (F.col(f"{c}_delta") / F.col("elapsed_s")).cast("decimal(30,9)") for c in ("rx", "tx")}
    pairs = deltas.join(sited, "host_id").select("site_id", "host_id", "prev_ts", "ts", *(exact[c].alias(c) for c in exact))
    changes = (pairs.select("site_id", F.explode(F.array(
        F.struct(F.col("prev_ts").alias("at"), *(F.col(c) for c in exact)),
        F.struct(F.col("ts").alias("at"), *((-F.col(c)).cast("decimal(30,9)").alias(c) for c in exact)))).alias("x"))
        .groupBy("site_id", F.col("x.at").alias("at")).agg(*(F.sum(F.col("x")[c]).alias(c) for c in exact)))
    loads = running_sums(changes, ["site_id"], list(exact), "at", bucket_seconds)
    peaks = loads.groupBy("site_id").agg(*(F.max(F.struct(F.col(f"{c}_upto").alias("load"), "at")).alias(c) for c in exact))
    counts = pairs.groupBy("site_id", "host_id").agg(F.lit(1).alias("one")).groupBy("site_id").agg(F.count("one").alias("hosts"))
    columns = []
    for c in exact:
        columns += [(F.col(c)["load"].cast("double") / unit_bytes(unit)).alias(f"peak_{c}_rate"), F.col(c)["at"].alias(f"peak_{c}_at")]
    return counts.join(peaks, "site_id").select("site_id", "hosts", *columns)


def rate_percentiles_approx(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Fleet-wide approximate median and 99th percentile of ``total_rate`` per UTC hour.

    ``percentile_approx`` merges fixed-size sketches map-side, so a busy hour
    costs a sketch, not a sort.
    """
    return (rates.groupBy(F.date_trunc("hour", "ts").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("samples"),
                      F.percentile_approx("total_rate", [0.5, 0.99], accuracy).alias("p")))\
        .select("hour", "samples", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p99"))
