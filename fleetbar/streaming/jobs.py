"""Streaming jobs: capture loading, health readings, network rates and the live board."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetbar.functions.sequence import max_before
from fleetbar.functions.units import unit_bytes
from fleetbar.operators import board, parse
from fleetbar.plans.health import capture_readings
from fleetbar.plans.ingest import load_captures
from fleetbar.sources.sinks import append_new_rows, latest_snapshot, publish_snapshot, read_written


def adaptive(batch):
    """``batch`` under adaptive execution, which a stream switches off for its own plan
    and thereby for all that a batch does.  Only with it are large partitions split."""
    def run(df: DataFrame, epoch_id: int) -> None:
        conf = df.sparkSession.conf
        before = conf.get("spark.sql.adaptive.enabled")
        conf.set("spark.sql.adaptive.enabled", "true")
        try:
            batch(df, epoch_id)
        finally:
            conf.set("spark.sql.adaptive.enabled", before)
    return run


def _start(stream_writer, checkpoint: str, available_now: bool = True,
           processing_time: str | None = None) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


# ------------------------------------------------------------------ loading

def load_captures_stream(captures: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the clean captures table (partitioned by probe and day) up to date, each capture once."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        append_new_rows(load_captures(df), target, ["capture_id"], ["probe", "day"])
    return _start(captures.writeStream.foreachBatch(adaptive(batch)), checkpoint, **trigger)


# ------------------------------------------------------------------ readings

def readings_stream(captures: DataFrame, target: str, quarantine: str, checkpoint: str,
                    **trigger) -> StreamingQuery:
    """Append CPU, temperature, disk, memory and acpi/sysfs battery readings; quarantine
    captures that cannot be parsed.  Readings depend on one capture each, so the
    result does not depend on how arrivals are cut into batches."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        readings = capture_readings(df).select(*board.READING_COLS, F.to_date("ts").alias("day")).persist()
        try:
            append_new_rows(readings, target, ["capture_id", "metric"], ["day"])
            append_new_rows(parse.rejected_captures(df), quarantine, ["source", "record_id"], ["source"])
        finally:
            readings.unpersist()
    return _start(captures.writeStream.foreachBatch(adaptive(batch)), checkpoint, **trigger)


# ------------------------------------------------------------------ board

def merge_latest(previous: DataFrame | None, latest: DataFrame) -> DataFrame:
    """Combine two (host_id, metric, chosen) tables, keeping the newer reading per key."""
    both = latest if previous is None else previous.unionByName(latest)
    c = F.col("chosen")
    return (both.groupBy("host_id", "metric")
                .agg(F.max_by("chosen", F.struct(c["ts"], c["value"], c["capture_id"])).alias("chosen")))


def status_board_stream(captures: DataFrame, latest_root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the latest reading per host and board metric current.  Each batch merges
    its newest readings into the published table and publishes the result as a
    new version; an older reading never replaces a newer one, so replays and
    out-of-order arrivals are harmless."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        fresh = board.latest_per_metric(capture_readings(df, distinct=False))
        prev = latest_snapshot(spark, latest_root)
        merged = merge_latest(read_written(spark, prev, board.LATEST_SCHEMA) if prev else None, fresh)
        publish_snapshot(merged, latest_root)
    return _start(captures.writeStream.foreachBatch(adaptive(batch)), checkpoint, **trigger)


def read_board(spark, latest_root: str) -> DataFrame:
    """The board (one row per host) from the newest published latest-readings table."""
    path = latest_snapshot(spark, latest_root)
    if path is None:
        raise FileNotFoundError(f"no published board below {latest_root}")
    return board.board_from_latest(read_written(spark, path, board.LATEST_SCHEMA))


# ------------------------------------------------------------------ network rates

#: Keys are dealt to so many groups, each with one state, since calling Python once per key would take most of the time.
RATE_SHARDS = 1024
RATE_STATE = "series array<string>, ts_us array<long>, rx_bytes array<long>, tx_bytes array<long>"
RATE_OUT = ("capture_id long, series string, ts_us long, elapsed_s double, "
            "rx_rate double, tx_rate double, total_rate double")
RATE_COLUMNS = ["capture_id", "host_id", "iface", "ts_us", "elapsed_s", "rx_rate", "tx_rate", "total_rate"]


def _rate_step(per_unit: float, interval_s: float | None = None, state_ttl_ms: int | None = None):
    """The state step for the series of one shard, self-contained so it ships to workers by value."""
    import numpy as np
    import pandas as pd

    columns = ["series", "ts_us", "rx_bytes", "tx_bytes"]

    def step(key, pdfs, state):
        # The last accepted sample of each series goes before the new ones, in order of arrival.
        known = pd.DataFrame(dict(zip(columns, state.get if state.exists else [[]] * 4)))
        known = known.astype({c: np.int64 for c in columns[1:]}).assign(capture_id=np.int64(0), new=False)
        fresh = [] if state.hasTimedOut else [p for p in pdfs if len(p)]
        if fresh:
            arrived = pd.concat(fresh, ignore_index=True).sort_values(["recv_us", "capture_id"], kind="mergesort")
            arrived = arrived[[*columns, "capture_id"]].assign(new=True)
            rows = pd.concat([known, arrived], ignore_index=True) if len(known) else arrived
        else:
            rows = known
        if rows.empty:
            return
        series = pd.factorize(rows["series"])[0]
        order = np.argsort(series, kind="stable")
        rows, series = rows.take(order), series[order]
        first = np.diff(series, prepend=-1) != 0
        newest = rows["ts_us"].groupby(series).cummax().to_numpy()
        accepted = first | (rows["ts_us"].to_numpy() > np.roll(newest, 1))
        touched = np.bincount(series, rows["new"]) > 0
        rows, series, first = rows[accepted], series[accepted], first[accepted]
        ts, rx, tx = (rows[c].to_numpy() for c in columns[1:])
        drx, dtx, elapsed = rx - np.roll(rx, 1), tx - np.roll(tx, 1), (ts - np.roll(ts, 1)) / 1e6

        last = rows[np.roll(first, -1)]
        if state_ttl_ms is not None:
            # Event time: a series without new samples is forgotten once the watermark passes its last one plus the TTL.
            watermark = state.getCurrentWatermarkMs()
            last = last[touched | (last["ts_us"].to_numpy() // 1000 + state_ttl_ms > watermark)]
        if last.empty:
            state.remove()
        else:
            state.update(tuple(last[c].tolist() for c in columns))
            if state_ttl_ms is not None:
                # The timeout may not lie before the watermark.
                state.setTimeoutTimestamp(max(int(last["ts_us"].min()) // 1000 + state_ttl_ms, watermark + 1))

        keep = ~first & (drx >= 0) & (dtx >= 0)
        if keep.any():
            divisor = elapsed[keep] if interval_s is None else float(interval_s)
            rxr, txr = drx[keep] / per_unit / divisor, dtx[keep] / per_unit / divisor
            yield pd.DataFrame({
                "capture_id": rows["capture_id"].to_numpy()[keep], "series": rows["series"].to_numpy()[keep],
                "ts_us": ts[keep], "elapsed_s": elapsed[keep], "rx_rate": rxr, "tx_rate": txr, "total_rate": rxr + txr})
    return step


def stream_rates(captures: DataFrame, unit: str = "MB", interval_s: float | None = None,
                 state_ttl: str | None = None) -> DataFrame:
    """Reset-aware rates per (host, iface) over a stream of captures.

    Samples are taken in arrival order; one is accepted only when newer than
    every earlier accepted sample of its key, and the last accepted sample is
    the key's state.  Keys are processed by the shard with vectorised numpy,
    not one by one.  ``interval_s`` replaces
    the elapsed time as divisor.  ``state_ttl`` (e.g. ``"1 day"``) drops the
    baseline of a key once event time (a watermark trailing the newest sample
    by the TTL) has moved that far past its last sample, so state does not
    grow with every interface ever seen; samples older than the watermark are
    then ignored, and a key's next sample after expiry starts afresh.
    """
    counters = (parse.net_counter_parse(captures, distinct=False, extra=["received_at"])
                .select("capture_id", F.concat(F.coalesce(F.col("host_id").cast("string"), F.lit("")), F.lit(":"), "iface").alias("series"),
                        F.unix_micros("ts").alias("ts_us"), F.unix_micros("received_at").alias("recv_us"), "rx_bytes", "tx_bytes"))
    ttl_ms = _duration_ms(state_ttl) if state_ttl else None
    timeout = GroupStateTimeout.EventTimeTimeout if ttl_ms else GroupStateTimeout.NoTimeout
    if ttl_ms:
        counters = counters.withColumn("ts", F.timestamp_micros("ts_us")).withWatermark("ts", state_ttl)
    rates = (counters.withColumn("shard", F.pmod(F.xxhash64("series"), F.lit(RATE_SHARDS))).groupBy("shard")
                     .applyInPandasWithState(_rate_step(unit_bytes(unit), interval_s, ttl_ms), RATE_OUT,
                                             RATE_STATE, "append", timeout))
    return (rates.withColumn("host_id", F.substring_index("series", ":", 1).try_cast("bigint"))
                 .withColumn("iface", F.expr("substr(series, instr(series, ':') + 1)")).select(*RATE_COLUMNS))


_UNIT_MS = {"ms": 1, "millisecond": 1, "second": 1000, "sec": 1000, "s": 1000, "minute": 60_000, "min": 60_000,
            "hour": 3_600_000, "h": 3_600_000, "day": 86_400_000, "d": 86_400_000}


def _duration_ms(text: str) -> int:
    """Milliseconds of a duration such as ``"30 minutes"`` or ``"1 day"``."""
    number, _, unit = text.strip().partition(" ")
    unit = unit.strip().lower().rstrip("s") if unit.strip().lower() not in ("ms", "s") else unit.strip().lower()
    if unit not in _UNIT_MS:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(float(number) * _UNIT_MS[unit])


def bandwidth_stream(captures: DataFrame, target: str, checkpoint: str, unit: str = "MB",
                     state_ttl: str | None = None, **trigger) -> StreamingQuery:
    """Write stream rates to ``target``, merged on (capture_id, iface)."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        rows = df.select(*[c for c in RATE_COLUMNS if c != "ts_us"],
                         F.timestamp_micros("ts_us").alias("ts")).distinct().withColumn("day", F.to_date("ts")).persist()
        try:
            append_new_rows(rows, target, ["capture_id", "iface"], ["day"])
        finally:
            rows.unpersist()
    return _start(stream_rates(captures, unit, state_ttl=state_ttl).writeStream.outputMode("append")
                  .foreachBatch(adaptive(batch)), checkpoint, **trigger)


# ------------------------------------------------------------------ cadence thinning

LATE_LIMIT_S = 600
CADENCE_ROWS = ("capture_id bigint, host_id bigint, ts timestamp, metric string, value double, band int, "
                "urgent boolean, window_start timestamp")


def thin_arrivals(readings: DataFrame, open_windows: DataFrame | None = None, cadences: dict[str, int] | None = None,
                  late_limit_s: int = LATE_LIMIT_S) -> DataFrame:
    """Per (host, metric), newly arrived readings (with ``received_at``) thinned to the last per polling window.

    A reading is too late when an earlier arrival of its key is more than
    ``late_limit_s`` newer.  ``open_windows`` are the rows that the arrivals before
    left unfinished; a key's newest reading is always among them, so they are all
    that has to be remembered.  In the result, ``final`` marks windows that can no
    longer change: whatever could still land in them would be too late.
    """
    cadences = cadences or board.CADENCE_S
    period = board.cadence_period(F.col("metric"), cadences)
    late_us = F.lit(late_limit_s * 1_000_000)
    # Open windows arrived before everything else, which a null time of arrival says.
    arrived = F.coalesce("received_at", F.lit("9999-01-01").cast("timestamp")).alias("received_at")
    rows = readings.filter(period.isNotNull()).select(*board.READING_COLS, arrived)
    if open_windows is not None:
        rows = rows.unionByName(open_windows.select(*board.READING_COLS, F.lit(None).cast("timestamp").alias("received_at")))
    rows = max_before(rows.withColumn("key", F.struct("host_id", "metric")), ["key"], ["received_at", "capture_id"],
                      "ts", "newest_before", ts_col="received_at")
    on_time = rows.filter(F.col("received_at").isNull() | F.col("newest_before").isNull()
                          | (F.unix_micros("ts") >= F.unix_micros("newest_before") - late_us))
    newest = F.max("ts").over(Window.partitionBy("host_id", "metric"))
    return board.sample_at_cadence(on_time, cadences).withColumn(
        "final", F.unix_micros("window_start") + period <= F.unix_micros(newest) - late_us)


def cadence_sample_stream(captures: DataFrame, final_target: str, open_root: str, checkpoint: str,
                          **trigger) -> StreamingQuery:
    """Append final windows to ``final_target``; publish the still-open windows below ``open_root``.

    The published windows are also what the next batch goes on from.  A batch that
    runs again after a stop finds its readings there or too late, and adds nothing.
    """
    names = T.StructType.fromDDL(CADENCE_ROWS).names

    def batch(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        prev = latest_snapshot(spark, open_root)
        readings = capture_readings(df, distinct=False, extra=["received_at"]).persist()
        thinned = thin_arrivals(readings, read_written(spark, prev, CADENCE_ROWS) if prev else None).persist()
        try:
            final = thinned.filter("final").select(*names, F.to_date("window_start").alias("day"))
            append_new_rows(final, final_target, ["host_id", "metric", "window_start"], ["day"])
            publish_snapshot(thinned.filter("not final").select(*names), open_root)
        finally:
            thinned.unpersist()
            readings.unpersist()
    return _start(captures.writeStream.foreachBatch(adaptive(batch)), checkpoint, **trigger)


def cadence_result(spark, final_target: str, open_root: str) -> DataFrame:
    """Windows as if the stream ended now: the final ones plus every still-open one."""
    parts = []
    from fleetbar.sources.sinks import path_exists
    if path_exists(spark, final_target):
        parts.append(read_written(spark, final_target, CADENCE_ROWS))
    prev = latest_snapshot(spark, open_root)
    if prev:
        parts.append(read_written(spark, prev, CADENCE_ROWS))
    out = board.union_all(parts)
    return out.select("capture_id", "host_id", "ts", "metric", "value", "band", "urgent", "window_start")
