"""Exact order statistics without collecting a group into one task.

``percentile_disc`` and ``row_number`` over a whole group keep or sort every
value of the group in one place.  Here the value (an integer, e.g.
microseconds) is located in two aggregation passes: counts per coarse bin find
the bin holding the wanted rank, then counts per distinct value inside that
bin find the value.  Both passes are ordinary grouped counts, combined
map-side, so the largest state is one bin's distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(df: DataFrame, group: Sequence[str], value: str, q: float = 0.5,
                   out: str = "quantile", bin_bits: int = 20) -> DataFrame:
    """Per group, the value at 1-based position ``ceil(q * n)`` of the ascending order.

    ``value`` must be an integral column; nulls are ignored.  Bins are
    ``2**bin_bits`` wide.
    """
    v = df.select(*group, F.col(value).cast("bigint").alias("_v")).filter(F.col("_v").isNotNull())
    binned = v.withColumn("_bin", F.shiftright(F.col("_v"), bin_bits))
    per_bin = binned.groupBy(*group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    per_bin = (per_bin.withColumn("_cum", F.sum("_n").over(upto))
                      .withColumn("_total", F.sum("_n").over(Window.partitionBy(*group))))
    per_bin = per_bin.withColumn("_rank", F.ceil(F.col("_total") * F.lit(q)).cast("bigint"))
    per_bin = per_bin.withColumn("_rank", F.greatest(F.col("_rank"), F.lit(1)))
    target = (per_bin.filter((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_n") < F.col("_rank")))
                     .select(*group, "_bin", (F.col("_rank") - (F.col("_cum") - F.col("_n"))).alias("_within")))
    inside = (binned.join(target.select(*group, "_bin"), [*group, "_bin"], "left_semi")
                    .groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_n")))
    upto_v = Window.partitionBy(*group).orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    inside = (inside.withColumn("_bin", F.shiftright(F.col("_v"), bin_bits))
                    .withColumn("_cum", F.sum("_n").over(upto_v)))
    picked = (inside.join(target, [*group, "_bin"])
                    .filter((F.col("_cum") >= F.col("_within")) & (F.col("_cum") - F.col("_n") < F.col("_within")))
                    .select(*group, F.col("_v").alias(out)))
    return picked
