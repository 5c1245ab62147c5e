"""Per-host status-bar settings: fold the change log, and find the settings in force.

The change log is small next to the captures (a handful of changes per host and
block), so "the settings in force at capture time" is an interval join: each
valid change holds from its ``changed_at`` until the next change of the same
host and block, and a capture joins the one interval containing its ``ts``.
The equi-part of the join is (host, block); adaptive execution splits a hot
host's partition (skew join) and broadcasts the interval table when it is
measured small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbar.functions.units import is_valid_unit

SETTING_COLS = ["interval_s", "instance", "warn", "crit", "unit"]

# Columns of the merge state: the deciding change per host and block.
STATE_SCHEMA = ("host_id bigint, block string, change_id bigint, changed_at timestamp, action string, "
                "interval_s int, instance string, warn double, crit double, unit string")

# Status-bar block that judges each probe's readings.
PROBE_BLOCK = {"mpstat": "cpu_usage", "sensors": "temperature", "df": "disk", "meminfo": "memory",
               "net_dev": "bandwidth", "acpi": "battery", "upower": "battery", "sysfs": "battery"}


def invalid_reason(changes: DataFrame) -> Column:
    """Why a change is invalid (null when it is valid)."""
    bad_unit = ((F.col("block") == "bandwidth") & F.col("unit").isNotNull()
                & ~is_valid_unit(F.col("unit")))
    bad_interval = F.col("interval_s").isNotNull() & (F.col("interval_s") <= 0)
    return F.when(bad_unit, "unknown_unit").when(bad_interval, "non_positive_interval")


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid changes, quarantined changes with ``reason``), each change_id once."""
    c = changes.distinct().withColumn("reason", invalid_reason(changes))
    return (c.filter(F.col("reason").isNull()).drop("reason"),
            c.filter(F.col("reason").isNotNull()))


def deciding_changes(valid: DataFrame) -> DataFrame:
    """The latest valid change per host and block (``set`` or ``unset``): the merge state."""
    row = F.struct("change_id", "changed_at", "action", *SETTING_COLS)
    return (valid.groupBy("host_id", "block")
                 .agg(F.max_by(row, F.struct("changed_at", "change_id")).alias("c"))
                 .select("host_id", "block", "c.*"))


def merge_changes(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of valid changes into a merge state (output of ``deciding_changes``).

    Applying the log in several batches gives the same state as one pass, and
    re-applying a batch changes nothing, because the latest change by
    ``(changed_at, change_id)`` wins regardless of arrival.
    """
    cols = ["host_id", "block", "change_id", "changed_at", "action", *SETTING_COLS]
    both = batch.select(*cols) if state is None else state.select(*cols).unionByName(batch.select(*cols))
    return deciding_changes(both)


def current_settings(state: DataFrame) -> DataFrame:
    """Settings in force now: the deciding change of each host and block, when it is a ``set``."""
    return (state.filter(F.col("action") == "set")
                 .select("host_id", "block", "change_id", "changed_at", *SETTING_COLS))


def block_settings_merge(changes: DataFrame) -> DataFrame:
    """Current settings per host and block from the whole change log."""
    valid, _ = split_changes(changes)
    return current_settings(deciding_changes(valid))


def setting_intervals(valid: DataFrame) -> DataFrame:
    """Each valid change with the time until which it decides (exclusive; null = open)."""
    w = Window.partitionBy("host_id", "block").orderBy("changed_at", "change_id")
    return valid.withColumn("valid_to", F.lead("changed_at").over(w))


def attach_settings(df: DataFrame, block: str | Column, valid: DataFrame,
                    ts_col: str = "ts") -> DataFrame:
    """Add the deciding change of ``block`` at each row's ``ts_col`` for its host:
    ``change_id`` and the setting columns, all null when the deciding change is an
    ``unset`` or there is none."""
    blk = F.lit(block) if isinstance(block, str) else block
    iv = setting_intervals(valid).select(
        F.col("host_id").alias("_s_host"), F.col("block").alias("_s_block"),
        F.col("changed_at").alias("_s_from"), F.col("valid_to").alias("_s_to"),
        F.struct(F.col("action"), F.col("change_id"), *[F.col(c) for c in SETTING_COLS]).alias("_s"))
    left = df.withColumn("_s_key", blk)
    cond = ((left["host_id"] == iv["_s_host"]) & (left["_s_key"] == iv["_s_block"])
            & (iv["_s_from"] <= left[ts_col])
            & (iv["_s_to"].isNull() | (left[ts_col] < iv["_s_to"])))
    j = left.join(iv, cond, "left")
    is_set = F.col("_s")["action"] == "set"
    return j.select(*df.columns, *[F.when(is_set, F.col("_s")[c]).alias(c)
                                   for c in ["change_id", *SETTING_COLS]])


def settings_in_force(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """For every health or network capture, the settings of its host and block at capture time."""
    pairs = []
    for k, v in PROBE_BLOCK.items():
        pairs += [F.lit(k), F.lit(v)]
    block = F.try_element_at(F.create_map(*pairs), F.col("probe"))
    c = (captures.filter(F.col("probe").isin(list(PROBE_BLOCK)))
                 .select("capture_id", "host_id", "ts", block.alias("block"))
                 .distinct())
    valid, _ = split_changes(changes)
    return attach_settings(c, F.col("block"), valid)


def settings_change_audit(changes: DataFrame) -> DataFrame:
    """Every change with its host's settings of the block right before and after it.

    An invalid change alters nothing, so its values before and after are equal.
    ``previous_change_id`` names the change that made the settings before; it and
    the ``old_`` columns are null where there were none.
    """
    own = F.struct("change_id", "action", *SETTING_COLS)
    earlier = (Window.partitionBy("host_id", "block").orderBy("changed_at", "change_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    c = changes.distinct().withColumn("valid", invalid_reason(changes).isNull())
    c = c.withColumn("before", F.last(F.when(F.col("valid"), own), ignorenulls=True).over(earlier))
    # After an ``unset`` there are no settings.
    c = c.withColumn("before", F.when(F.col("before")["action"] == "set", F.col("before")))
    c = c.withColumn("after", F.when(~F.col("valid"), F.col("before")).when(F.col("action") == "set", own))
    return c.select("change_id", "host_id", "block", "changed_at", "action", "valid",
                    F.col("before")["change_id"].alias("previous_change_id"),
                    *[F.col("before")[s].alias(f"old_{s}") for s in SETTING_COLS],
                    *[F.col("after")[s].alias(f"new_{s}") for s in SETTING_COLS])
