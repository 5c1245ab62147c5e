"""Alarms on arriving captures: low batteries, and hosts that fall silent.

The clock of both jobs is the newest arrival so far (``received_at``), so their
results don't depend on how arrivals are cut into batches.  What may still change
is kept in a small published table that each batch replaces: the last ten minutes
of battery reports, or one row per host.  What is certain is appended once.
A batch that runs again after a stop finds its own rows and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetbar.functions.sequence import with_previous
from fleetbar.operators import health, parse
from fleetbar.sources.sinks import append_new_rows, latest_snapshot, path_exists, publish_snapshot, read_written
from fleetbar.streaming.jobs import _start, adaptive

#: How long a low battery waits for the adapter's state, in seconds, and the charge that counts as low.
ADAPTER_WAIT_S = 600
LOW_PCT = 20
#: A host is silent after so many seconds without a capture.
SILENCE_S = 3600

ALERTS = "capture_id bigint, host_id bigint, ts timestamp, format string, pct int, urgent boolean, adapter string"
WAITING = "capture_id bigint, host_id bigint, ts timestamp, received_at timestamp, format string, pct int, urgent boolean, adapter string"
SILENCES = "host_id bigint, last_received_at timestamp, alarm_at timestamp, resumed_at timestamp"
LAST_SEEN = "host_id bigint, received_at timestamp"


def _names(schema: str) -> list[str]:
    return T.StructType.fromDDL(schema).names


def _later(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000))


def _newest(*arrivals: DataFrame) -> int | None:
    """The newest ``received_at`` of all rows, in microseconds."""
    found = [rows.agg(F.max(F.unix_micros("received_at"))).first()[0] for rows in arrivals]
    return max((x for x in found if x is not None), default=None)


def _published(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest version of a published table, empty before the first."""
    path = latest_snapshot(spark, root)
    return read_written(spark, path, schema) if path else spark.createDataFrame([], schema)


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_written(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


# ------------------------------------------------------------------ low batteries

def low_batteries(captures: DataFrame) -> DataFrame:
    """Battery reports that themselves say discharging, with a charge below ``LOW_PCT``."""
    extra = ["received_at"]
    acpi = health.battery_rollup_of_captures(captures, extra=extra).filter("has_battery").withColumn("format", F.lit("acpi"))
    units = parse.battery_parse(captures, extra=extra).filter(F.col("format").isin("upower", "sysfs"))
    # Each format has its own mark for urgent, as on the status bar.
    units = units.withColumn("urgent", (F.col("format") == "upower") & (F.col("pct") < 5))
    columns = ["capture_id", "host_id", "ts", "received_at", "format", "pct", "urgent"]
    found = acpi.select(*columns, "state").unionByName(units.select(*columns, "state"))
    return found.filter((F.lower("state") == "discharging") & (F.col("pct") < LOW_PCT)).select(*columns)


def adapter_reports(captures: DataFrame) -> DataFrame:
    """``ac`` captures that say whether the power adapter is plugged in."""
    word = F.regexp_extract("body", r":\s*(\S+)", 1)
    return (captures.filter(F.col("probe") == "ac").select("capture_id", "host_id", "ts", "received_at", word.alias("adapter"))
            .filter(F.col("adapter").isin("on-line", "off-line")))


def _with_adapter(waiting: DataFrame) -> DataFrame:
    """Low batteries (rows with a format) with the adapter reported for the same poll at about the same time."""
    alerts = waiting.filter("format is not null").drop("adapter")
    adapters = waiting.filter("format is null").select("host_id", "ts", F.col("capture_id").alias("by"), F.col("received_at").alias("heard_at"), "adapter")
    near = F.abs(F.unix_micros("received_at") - F.unix_micros("heard_at")) <= ADAPTER_WAIT_S * 1_000_000
    # A poll that was reported twice or more has its first adapter report decide.
    known = (alerts.join(adapters, ["host_id", "ts"]).filter(near).groupBy("capture_id").agg(F.min_by("adapter", "by").alias("adapter")))
    return alerts.join(known, "capture_id", "left")


def live_discharge_alerts(captures: DataFrame, target: str, waiting_root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append each low battery to ``target`` once ten minutes have brought or not brought
    the adapter's state; those still waiting are below ``waiting_root``."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        df = df.dropDuplicates(["capture_id"]).persist()
        waiting = None
        try:
            fresh = low_batteries(df).unionByName(adapter_reports(df), allowMissingColumns=True).select(*_names(WAITING))
            waiting = _published(spark, waiting_root, WAITING).unionByName(fresh).dropDuplicates(["capture_id"]).persist()
            clock = _newest(df, waiting)
            if clock is None:
                return
            # An adapter report counts for alerts up to ten minutes later, which then wait as long themselves.
            age = F.lit(clock) - F.unix_micros("received_at")
            done = age > ADAPTER_WAIT_S * 1_000_000
            past = age > 2 * ADAPTER_WAIT_S * 1_000_000
            final = _with_adapter(waiting).filter(done).select(*_names(ALERTS), F.to_date("ts").alias("day"))
            append_new_rows(final, target, ["capture_id"], ["day"])
            kept = waiting.filter(~F.when(F.col("format").isNull(), past).otherwise(done))
            publish_snapshot(kept, waiting_root)
        finally:
            df.unpersist()
            if waiting is not None:
                waiting.unpersist()
    return _start(captures.writeStream.foreachBatch(adaptive(batch)), checkpoint, **trigger)


def discharge_alerts_so_far(spark: SparkSession, target: str, waiting_root: str) -> DataFrame:
    """All alerts up to now; those still waiting have the adapter known so far."""
    final = _written(spark, target, ALERTS)
    return final.unionByName(_with_adapter(_published(spark, waiting_root, WAITING)).select(*final.columns))


# ------------------------------------------------------------------ silent hosts

def _in_service(silences: DataFrame, hosts: DataFrame) -> DataFrame:
    """Silences of enrolled hosts that were not retired when the alarm was due."""
    return (silences.join(hosts.select("host_id", "retired_at"), "host_id")
            .filter(F.col("retired_at").isNull() | (F.col("retired_at") > F.col("alarm_at"))).drop("retired_at"))


def silence_alarms(captures: DataFrame, hosts: DataFrame, closed: str, seen_root: str, checkpoint: str,
                   silence_s: int = SILENCE_S, **trigger) -> StreamingQuery:
    """Append each silence that ended to ``closed``, and keep every host's last arrival below ``seen_root``.

    ``open_silences`` reads the hosts that are silent now from the latter.
    """
    def batch(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        arrivals = df.select("host_id", "received_at").distinct().persist()
        try:
            before = _published(spark, seen_root, LAST_SEEN)
            pairs = with_previous(before.unionByName(arrivals), ["host_id"], ["received_at"], ["received_at"], ts_col="received_at")
            alarm = _later(F.col("prev_received_at"), silence_s)
            ended = pairs.filter(F.col("has_previous") & (F.col("received_at") > alarm)).select(
                "host_id", F.col("prev_received_at").alias("last_received_at"), alarm.alias("alarm_at"), F.col("received_at").alias("resumed_at"))
            append_new_rows(_in_service(ended, hosts).withColumn("day", F.to_date("last_received_at")), closed, ["host_id", "last_received_at"], ["day"])
            last = before.unionByName(arrivals).groupBy("host_id").agg(F.max("received_at").alias("received_at"))
            publish_snapshot(last, seen_root)
        finally:
            arrivals.unpersist()
    return _start(captures.writeStream.foreachBatch(adaptive(batch)), checkpoint, **trigger)


def open_silences(spark: SparkSession, hosts: DataFrame, seen_root: str, silence_s: int = SILENCE_S) -> DataFrame:
    """Hosts that are silent now: no capture for ``silence_s`` seconds before the newest arrival."""
    alarm, seen = _later(F.col("received_at"), silence_s), _published(spark, seen_root, LAST_SEEN)
    silent = seen.filter(F.unix_micros(alarm) < F.lit(_newest(seen))).select(
        "host_id", F.col("received_at").alias("last_received_at"), alarm.alias("alarm_at"), F.lit(None).cast("timestamp").alias("resumed_at"))
    return _in_service(silent, hosts)


def silences_so_far(spark: SparkSession, hosts: DataFrame, closed: str, seen_root: str, silence_s: int = SILENCE_S) -> DataFrame:
    """All alarms up to now, the closed ones and those still open."""
    return _written(spark, closed, SILENCES).unionByName(open_silences(spark, hosts, seen_root, silence_s))
