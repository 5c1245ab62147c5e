"""Connected components of a large link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbar.llm.common import cut_lineage

#: Links that a task contracts at once.
TOGETHER = 500_000


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node linked with each of ``n`` nodes, for links ``a[i]``-``b[i]``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            break
        a, b = a[root[a] != root[b]], b[root[a] != root[b]]
    return root


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace every ``TOGETHER`` links or so by stars around their smallest nodes."""
    def stars() -> pa.RecordBatch:
        links = np.concatenate(held, axis=1)
        nodes, at = np.unique(links, return_inverse=True)
        at = at.reshape(links.shape)
        root = roots(at[0], at[1], len(nodes))
        leaf = root != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[leaf]), pa.array(nodes[root[leaf]])], names=["a", "b"])

    held, size = [], 0
    for batch in batches:
        held.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]))
        size += len(batch)
        if size >= TOGETHER:
            yield stars()
            held, size = [], 0
    if held:
        yield stars()


def _are_stars(pairs: DataFrame) -> bool:
    """Whether no node has two parents and no parent has a parent."""
    ends = pairs.select("a", F.lit(1).alias("up")).union(pairs.select("b", F.lit(0)))
    return ends.groupBy("a").agg(F.sum("up").alias("parents"), F.min("up").alias("least")).filter("parents > least").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two long columns; direction, repeats and links of a node to
    itself don't matter, links with a null are ignored.  Returns ``node`` and
    ``component`` for every node that isn't its component's smallest.  Each
    round shortens all paths (about log(n) rounds) and writes its links to the
    checkpoint folder.  Minima are pre-aggregated, so a node with very many
    links costs no task more than its share.
    """
    first, second = links.columns
    pairs = links.select(F.col(first).cast("long").alias("a"), F.col(second).cast("long").alias("b")).filter("a <> b")
    # a is the larger end from here on.  What one task holds is solved there, so few
    # links need no round, and the driver keeps no threads for the joins of one.
    pairs = cut_lineage(pairs.mapInArrow(_contract, "a long, b long").distinct().mapInArrow(_contract, "a long, b long"))
    while not _are_stars(pairs):
        # All larger neighbours of a node move to its smallest neighbour ...
        lowest = pairs.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        large = pairs.join(lowest, "b", "left").select("a", F.coalesce("low", "b").alias("b")).distinct()
        # ... then all smaller neighbours do.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*").filter("a <> b").distinct()
        pairs = cut_lineage(small.mapInArrow(_contract, "a long, b long"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
