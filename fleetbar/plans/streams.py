"""Streaming jobs run to the end of the available input (``availableNow``).

Each job keeps its checkpoint below the shared folder, so running it again
resumes where it stopped and re-reads nothing already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetbar.plans.paths import dataset_folder
from fleetbar.session import prepare
from fleetbar.sources.sinks import read_written
from fleetbar.sources.streams import stream_table
from fleetbar.sources.tables import hosts, table_path
from fleetbar.streaming import alarms, jobs

CAPTURE_COLUMNS = ["capture_id", "host_id", "ts", "received_at", "probe", "body", "day"]
CAPTURES_TABLE = ("capture_id bigint, host_id bigint, ts timestamp, received_at timestamp, probe string, "
                  "body string, day date")
READINGS_TABLE = ("capture_id bigint, host_id bigint, ts timestamp, metric string, value double, band int, "
                  "urgent boolean")
RATES_TABLE = ("capture_id bigint, host_id bigint, iface string, elapsed_s double, rx_rate double, tx_rate double, "
               "total_rate double, ts timestamp")


def _source(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(prepare(spark), table_path(base_dir, "captures"), "captures")


def captures_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuously load arriving captures into the clean captures table, each once."""
    target = dataset_folder(spark, base_dir, "stream", "captures")
    q = jobs.load_captures_stream(_source(spark, base_dir), target,
                                  dataset_folder(spark, base_dir, "stream", "captures_checkpoint"))
    q.awaitTermination()
    return read_written(spark, target, CAPTURES_TABLE).select(*CAPTURE_COLUMNS)


def readings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuously turn arriving captures into CPU, temperature, disk, memory and battery readings."""
    target = dataset_folder(spark, base_dir, "stream", "readings")
    q = jobs.readings_stream(_source(spark, base_dir), target,
                             dataset_folder(spark, base_dir, "stream", "quarantine"),
                             dataset_folder(spark, base_dir, "stream", "readings_checkpoint"))
    q.awaitTermination()
    return read_written(spark, target, READINGS_TABLE)


def bandwidth_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous reset-aware rates per host and interface, with the previous sample as state."""
    target = dataset_folder(spark, base_dir, "stream", "rates")
    q = jobs.bandwidth_stream(_source(spark, base_dir), target,
                              dataset_folder(spark, base_dir, "stream", "rates_progress"))
    q.awaitTermination()
    return read_written(spark, target, RATES_TABLE).select("capture_id", "host_id", "iface", "ts", "elapsed_s",
                                                           "rx_rate", "tx_rate", "total_rate")


def status_board_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the fleet status board current as captures arrive."""
    root = dataset_folder(spark, base_dir, "stream", "board_latest")
    q = jobs.status_board_stream(_source(spark, base_dir), root,
                                 dataset_folder(spark, base_dir, "stream", "board_checkpoint"))
    q.awaitTermination()
    return jobs.read_board(spark, root)


def cadence_sample_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuously thin readings to one per polling period, dropping readings that arrive too late."""
    final = dataset_folder(spark, base_dir, "stream", "cadence_final")
    open_root = dataset_folder(spark, base_dir, "stream", "cadence_open")
    q = jobs.cadence_sample_stream(_source(spark, base_dir), final, open_root,
                                   dataset_folder(spark, base_dir, "stream", "cadence_progress"))
    q.awaitTermination()
    return jobs.cadence_result(spark, final, open_root)


def live_discharge_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert on low, discharging batteries as reports arrive, with the power adapter's state."""
    target = dataset_folder(spark, base_dir, "stream", "discharge_alerts")
    waiting = dataset_folder(spark, base_dir, "stream", "discharge_waiting")
    alarms.live_discharge_alerts(_source(spark, base_dir), target, waiting,
                                 dataset_folder(spark, base_dir, "stream", "discharge_checkpoint")).awaitTermination()
    return alarms.discharge_alerts_so_far(spark, target, waiting)


def silence_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raise an alarm when a host stops reporting, and close it when the host reports again."""
    closed = dataset_folder(spark, base_dir, "stream", "silences")
    seen = dataset_folder(spark, base_dir, "stream", "last_arrivals")
    enrolled = hosts(spark, base_dir)
    alarms.silence_alarms(_source(spark, base_dir), enrolled, closed, seen,
                          dataset_folder(spark, base_dir, "stream", "silence_checkpoint")).awaitTermination()
    return alarms.silences_so_far(spark, enrolled, closed, seen)
