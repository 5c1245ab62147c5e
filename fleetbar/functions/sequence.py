"""Ordered-sequence helpers that stay balanced when one key is huge.

A plain ``lag().over(Window.partitionBy(key).orderBy(ts))`` sends every row of a
key to one task, so a gateway host holding a third of the fleet's rows would
run on one core.  These helpers partition by the key *and* a time bucket
(default one hour), compute within buckets, and repair each bucket's first row
from a small per-bucket summary (one row per key and bucket), so the work
spreads over ``keys x buckets`` tasks and only the summary is shuffled a
second time.

The ordering must start with the timestamp the bucket is cut from, so that
bucket order agrees with row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_COL = "_seq_bucket"


def _bucket(ts_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(bucket_seconds * 1_000_000))


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Rows without a key belong to no sequence.  Filtering them up front also
    # keeps both uses of the bucketed rows identical, so Spark reuses one
    # shuffle for the rows and their per-bucket summary.
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], ts_col: str = "ts", bucket_seconds: int = 3600,
                  drop_copies: bool = False, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``carry``: its value on the preceding row.

    Rows are ordered per ``keys`` by ``order`` (which must begin with ``ts_col``).
    A key's first row gets nulls and ``has_previous = false``.  With
    ``drop_copies`` a row equal to its predecessor in every ``order`` and
    ``carry`` column is a repeated delivery and is removed; the copy then never
    serves as anyone's predecessor beyond the identical original.
    """
    cols = list(dict.fromkeys([*order, *carry]))
    row = F.struct(*[F.col(c) for c in cols])
    by_order = F.struct(*[F.col(c) for c in order])
    within = Window.partitionBy(*keys, BUCKET_COL).orderBy(*order)
    d = (_non_null_keys(df, keys).withColumn(BUCKET_COL, _bucket(ts_col, bucket_seconds))
           .withColumn("_seq_prev", F.lag(row).over(within))
           .withColumn("_seq_rn", F.row_number().over(within)))
    if drop_copies:
        same = F.lit(True)
        for c in cols:
            same = same & F.col("_seq_prev")[c].eqNullSafe(F.col(c))
        d = d.filter(~F.coalesce(same, F.lit(False)))
    tails = (d.groupBy(*keys, BUCKET_COL)
              .agg(F.max_by(row, by_order).alias("_seq_tail")))
    across = Window.partitionBy(*keys).orderBy(BUCKET_COL)
    carried = (tails.withColumn("_seq_carry", F.lag("_seq_tail").over(across))
                    .drop("_seq_tail"))
    out = d.join(carried, [*keys, BUCKET_COL], "left")
    prev = F.when(F.col("_seq_rn") == 1, F.col("_seq_carry")).otherwise(F.col("_seq_prev"))
    out = out.withColumn("_seq_p", prev)
    out = out.select(
        *[c for c in df.columns],
        *[F.col("_seq_p")[c].alias(prefix + c) for c in carry],
        F.col("_seq_p").isNotNull().alias("has_previous"),
    )
    return out


def last_marked(df: DataFrame, keys: Sequence[str], order: Sequence[str], marked: Column,
                value: Column, name: str, ts_col: str = "ts",
                bucket_seconds: int = 3600) -> DataFrame:
    """Add column ``name``: ``value`` taken from the latest row at or before each row
    (same ``keys``, ordered by ``order``) on which ``marked`` holds; null if none.

    Used to label runs: mark each run's first row and every row learns the start
    of the run it belongs to.
    """
    by_order = F.struct(*[F.col(c) for c in order])
    upto = (Window.partitionBy(*keys, BUCKET_COL).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = (_non_null_keys(df, keys).withColumn(BUCKET_COL, _bucket(ts_col, bucket_seconds))
           .withColumn("_lm_mark", F.when(marked, value))
           .withColumn("_lm_in", F.last("_lm_mark", ignorenulls=True).over(upto)))
    tails = (d.groupBy(*keys, BUCKET_COL)
              .agg(F.max_by("_lm_mark", F.when(F.col("_lm_mark").isNotNull(), by_order))
                   .alias("_lm_tail")))
    before = (Window.partitionBy(*keys).orderBy(BUCKET_COL)
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = (tails.withColumn("_lm_carry", F.last("_lm_tail", ignorenulls=True).over(before))
                    .drop("_lm_tail"))
    out = d.join(carried, [*keys, BUCKET_COL], "left")
    return out.select(*df.columns, F.coalesce("_lm_in", "_lm_carry").alias(name))


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str,
               ts_col: str, bucket_seconds: int = 3600) -> DataFrame:
    """Add column ``name``: the greatest ``value`` among rows strictly before each row
    (same ``keys``, ordered by ``order``, which must begin with ``ts_col``); null if none."""
    before_in = (Window.partitionBy(*keys, BUCKET_COL).orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, -1))
    d = (_non_null_keys(df, keys).withColumn(BUCKET_COL, _bucket(ts_col, bucket_seconds))
           .withColumn("_mb_in", F.max(value).over(before_in)))
    tails = d.groupBy(*keys, BUCKET_COL).agg(F.max(value).alias("_mb_tail"))
    before = (Window.partitionBy(*keys).orderBy(BUCKET_COL)
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = (tails.withColumn("_mb_carry", F.max("_mb_tail").over(before)).drop("_mb_tail"))
    out = d.join(carried, [*keys, BUCKET_COL], "left")
    return out.select(*df.columns, F.greatest("_mb_in", "_mb_carry").alias(name))


def running_sums(df: DataFrame, keys: Sequence[str], columns: Sequence[str], ts_col: str = "ts",
                 bucket_seconds: int = 3600) -> DataFrame:
    """Add ``c + "_upto"`` for every ``c`` in ``columns``: its sum over all rows of the same
    ``keys`` up to and including this one.  ``df`` has one row per ``keys`` and ``ts_col``."""
    d = _non_null_keys(df, keys).withColumn(BUCKET_COL, _bucket(ts_col, bucket_seconds))
    upto = (Window.partitionBy(*keys, BUCKET_COL).orderBy(ts_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy(*keys).orderBy(BUCKET_COL)
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (d.groupBy(*keys, BUCKET_COL).agg(*[F.sum(c).alias(c) for c in columns])
               .select(*keys, BUCKET_COL, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_rs_{c}") for c in columns]))
    within = d.select("*", *[F.sum(c).over(upto).alias(f"_rw_{c}") for c in columns])
    return within.join(before, [*keys, BUCKET_COL]).select(
        *df.columns, *[(F.col(f"_rw_{c}") + F.col(f"_rs_{c}")).alias(f"{c}_upto") for c in columns])
