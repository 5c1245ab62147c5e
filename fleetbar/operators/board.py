"""The fleet status board: one long readings table, the latest value per host and
metric side by side, cadence thinning, and the alert histories built on it.

``readings`` rows are ``(capture_id, host_id, ts, metric, value, band, urgent)``,
one per capture and metric.  "Latest" always means greatest ``ts``, then greater
``value``, then greater ``capture_id``: arrival order never matters, so a late
older reading can never replace a newer one.  Every "latest" is a
``max_by`` aggregate, which Spark combines map-side before the shuffle, so a
host with a third of all rows still sends one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbar.functions.sequence import last_marked, with_previous

BOARD_METRICS = ("cpu", "temperature", "disk_free", "memory", "battery")
# Network rates stand on the board without a band.
BOARD_RATES = ("net_rx", "net_tx")

# Polling period of each status-bar block, in seconds: how often the bar
# refreshes the metric, and so the width of its cadence window.
CADENCE_S = {"net_rx": 3, "net_tx": 3, "cpu": 20, "memory": 20, "temperature": 30,
             "battery": 30, "disk_free": 300}

READING_COLS = ["capture_id", "host_id", "ts", "metric", "value", "band", "urgent"]

# The latest reading per host and metric, as ``latest_per_metric`` returns it.
LATEST_SCHEMA = ("host_id bigint, metric string, "
                 "chosen struct<value: double, band: int, urgent: boolean, ts: timestamp, capture_id: bigint>")


def as_readings(df: DataFrame, metric: str | Column, value: Column, band: Column | None = None,
                urgent: Column | None = None, extra=()) -> DataFrame:
    """Project any per-capture measure onto the readings schema (plus ``extra`` columns)."""
    m = F.lit(metric) if isinstance(metric, str) else metric
    return df.select("capture_id", "host_id", "ts", *extra, m.alias("metric"),
                     value.cast("double").alias("value"),
                     (band if band is not None else F.lit(None)).cast("int").alias("band"),
                     (urgent if urgent is not None else F.lit(False)).cast("boolean").alias("urgent"))


def union_all(frames) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest_per_metric(readings: DataFrame, metrics=BOARD_METRICS) -> DataFrame:
    """(host_id, metric, chosen) with the latest reading of each board metric."""
    chosen = F.struct("value", "band", "urgent", "ts", "capture_id")
    order = F.struct("ts", "value", "capture_id")
    return (readings.filter(F.col("metric").isin(list(metrics)))
                    .groupBy("host_id", "metric")
                    .agg(F.max_by(chosen, order).alias("chosen")))


def board_from_latest(latest: DataFrame, metrics=BOARD_METRICS, rates=()) -> DataFrame:
    """Pivot (host, metric, chosen) rows into one board row per host; ``rates`` have no band."""
    aggs = []
    for m in [*metrics, *rates]:
        pick = F.max(F.when(F.col("metric") == m, F.col("chosen")))
        aggs.append(pick["value"].alias(f"{m}_value"))
        if m in metrics:
            aggs.append(pick["band"].alias(f"{m}_band"))
    return (latest.groupBy("host_id")
                  .agg(F.max(F.col("chosen")["ts"]).alias("as_of"), *aggs,
                       F.bool_or(F.coalesce(F.col("chosen")["urgent"], F.lit(False))).alias("any_urgent")))


def status_board(readings: DataFrame, metrics=BOARD_METRICS, rates=()) -> DataFrame:
    """Each host's latest value and band per health metric and its latest ``rates``, side
    by side, with ``any_urgent``."""
    return board_from_latest(latest_per_metric(readings, [*metrics, *rates]), metrics, rates)


def cadence_period(metric: Column, cadences: dict[str, int] = CADENCE_S) -> Column:
    """The metric's polling period in microseconds, null for a metric without one."""
    pairs = []
    for k, v in cadences.items():
        pairs += [F.lit(k), F.lit(v * 1_000_000)]
    return F.try_element_at(F.create_map(*pairs), metric)


def cadence_window_start(metric: Column, ts: Column, cadences: dict[str, int] = CADENCE_S) -> Column:
    """Start of the epoch-aligned tumbling window of ``ts`` for the metric's period."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, cadence_period(metric, cadences)))


def sample_at_cadence(readings: DataFrame, cadences: dict[str, int] = CADENCE_S) -> DataFrame:
    """One reading per host, metric and polling period: the last of each tumbling window."""
    d = readings.withColumn("window_start", cadence_window_start(F.col("metric"), F.col("ts"), cadences))
    d = d.filter(F.col("window_start").isNotNull())
    row = F.struct(*READING_COLS)
    return (d.groupBy("host_id", "metric", "window_start")
             .agg(F.max_by(row, F.struct("ts", "capture_id")).alias("r"))
             .select(*[F.col("r")[c].alias(c) for c in READING_COLS], "window_start"))


def stale_board_entries(readings: DataFrame, cadences: dict[str, int] = CADENCE_S,
                        periods: int = 3) -> DataFrame:
    """Board metrics whose latest reading is more than ``periods`` polling periods older
    than the host's latest report of any board metric."""
    last = (readings.filter(F.col("metric").isin(list(BOARD_METRICS)))
                    .groupBy("host_id", "metric").agg(F.max("ts").alias("last_ts")))
    last = last.withColumn("host_last_ts", F.max("last_ts").over(Window.partitionBy("host_id")))
    pairs = []
    for k, v in cadences.items():
        pairs += [F.lit(k), F.lit(v * periods * 1_000_000)]
    slack = F.try_element_at(F.create_map(*pairs), F.col("metric"))
    stale = F.unix_micros("last_ts") < F.unix_micros("host_last_ts") - slack
    return last.select("host_id", "metric", "last_ts", "host_last_ts", stale.alias("stale"))


def fleet_band_counts(board: DataFrame, hosts: DataFrame, metrics=BOARD_METRICS) -> DataFrame:
    """Hosts per kind, metric and band on the current board."""
    j = board.join(hosts.select("host_id", "kind"), "host_id", "left")
    stacked = j.select("kind", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_band").alias("band")) for m in metrics
    ])).alias("mb")).select("kind", "mb.metric", "mb.band")
    return (stacked.filter(F.col("band").isNotNull())
                   .groupBy("kind", "metric", "band").agg(F.count(F.lit(1)).alias("hosts")))


def fleet_health_daily(readings: DataFrame) -> DataFrame:
    """Per host and UTC day: peak CPU, mean memory, peak temperature, lowest free disk,
    urgent readings and all readings."""
    m, v = F.col("metric"), F.col("value")
    return (readings.groupBy("host_id", F.to_date("ts").alias("day"))
                    .agg(F.max(F.when(m == "cpu", v)).alias("max_cpu"),
                         F.avg(F.when(m == "memory", v)).alias("mean_memory"),
                         F.max(F.when(m == "temperature", v)).alias("max_temperature"),
                         F.min(F.when(m == "disk_free", v)).alias("min_disk_free"),
                         F.count(F.when(F.col("urgent"), 1)).alias("urgent_readings"),
                         F.count(F.lit(1)).alias("readings")))


def band_transitions(readings: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Every change of band per host and metric (the first reading of a key emits nothing)."""
    r = readings.filter(F.col("band").isNotNull())
    seq = with_previous(r, ["host_id", "metric"], ["ts", "capture_id"], ["band"],
                        bucket_seconds=bucket_seconds)
    return (seq.filter(F.col("has_previous") & (F.col("band") != F.col("prev_band")))
               .select("host_id", "metric", "ts", "capture_id",
                       F.col("prev_band").alias("from_band"), F.col("band").alias("to_band")))


def urgent_episodes(readings: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Maximal runs of consecutive urgent readings per host and metric.

    An urgent reading belongs to the run that follows the latest non-urgent
    reading before it (or the key's first reading), so one bucketed pass that
    labels each row with that reading identifies every run.
    """
    keys, order = ["host_id", "metric"], ["ts", "capture_id"]
    calm = ~F.coalesce(F.col("urgent"), F.lit(False))
    labelled = last_marked(readings, keys, order, calm, F.struct("ts", "capture_id"), "calm_before",
                           bucket_seconds=bucket_seconds)
    return (labelled.filter(F.col("urgent"))
                    .groupBy("host_id", "metric", "calm_before")
                    .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
                         F.count(F.lit(1)).alias("readings"), F.max("value").alias("peak_value"))
                    .drop("calm_before"))


def trouble_sequences(episodes: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Which metric turns urgent shortly before which other one, over all hosts.

    An episode (see ``urgent_episodes``) counts as preceded by another metric if
    an episode of that metric began on the same host earlier, by at most
    ``window_seconds``.  Returns one row per pair of metrics that occurs:
    ``first_metric``, ``then_metric``, the ``hosts`` and episodes of the second
    that the first ``preceded``, all ``episodes`` of the second, and the
    ``share`` preceded.

    Earlier episodes are met through their first and last start in each window
    of time, so a host with very many episodes pairs none of them with each other.
    """
    micros = window_seconds * 1_000_000
    starts = (episodes.filter("host_id is not null and metric is not null and started_at is not null")
                      .select("host_id", "metric", F.unix_micros("started_at").alias("at")).distinct()
                      .withColumn("span", F.floor(F.col("at") / F.lit(micros))))
    spans = (starts.groupBy("host_id", F.col("metric").alias("first_metric"), "span")
                   .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at")))
    # A span serves the episodes of its own and of the next one.
    served = spans.select("host_id", "first_metric", "first_at", "last_at",
                          F.explode(F.array(F.col("span"), F.col("span") + 1)).alias("span"))
    earlier = (F.col("first_at") < F.col("at")) & (F.greatest(F.when(F.col("last_at") < F.col("at"), F.col("last_at")), "first_at")
                                                   >= F.col("at") - micros)
    preceded = (starts.join(served, ["host_id", "span"]).filter((F.col("metric") != F.col("first_metric")) & earlier)
                      .select("first_metric", F.col("metric").alias("then_metric"), "host_id", "at").distinct()
                      .groupBy("first_metric", "then_metric", "host_id").agg(F.count(F.lit(1)).alias("n"))
                      .groupBy("first_metric", "then_metric").agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("preceded")))
    totals = starts.groupBy(F.col("metric").alias("then_metric")).agg(F.count(F.lit(1)).alias("episodes"))
    return (preceded.join(totals, "then_metric")
                    .select("first_metric", "then_metric", "hosts", "preceded", "episodes",
                            (F.col("preceded") / F.col("episodes")).alias("share")))


def readings_hourly(readings: DataFrame) -> DataFrame:
    """Per host, metric and UTC hour: reading count, lowest, mean and highest value, and
    urgent readings -- the history behind a status-bar sparkline."""
    return (readings.groupBy("host_id", "metric", F.date_trunc("hour", "ts").alias("hour"))
                    .agg(F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"),
                         F.avg("value").alias("mean_value"), F.max("value").alias("max_value"),
                         F.count(F.when(F.col("urgent"), 1)).alias("urgent_readings")))
