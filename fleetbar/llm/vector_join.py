"""Near-duplicate embeddings by an exact metric range join.

Unit vectors with cosine ``c`` are ``sqrt(2 - 2c)`` apart, so a cosine threshold
is a range join.  Pivots partition the vectors into cells; the triangle
inequality tells which vectors near a border must also be seen by a
neighbouring cell; then all cells join independently, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbar.llm.common import cut_lineage
from fleetbar.llm.components import connected_components, roots

PIVOTS = 8
#: Rows on either side of one tile.
TILE = 2048


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's direction in double precision, with a fingerprint of vector and label.

    Both are null for a vector or label that can't be linked.
    """
    for batch in batches:
        prints, units = [], []
        for label, values in zip(batch.column(1).to_pylist(), batch.column(2)):
            unit = None
            if label is not None and values.is_valid and values.values.null_count == 0:
                v = values.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
                top = np.abs(v).max(initial=0)
                if 0 < top < np.inf:
                    unit = v / top
                    unit = (unit / np.linalg.norm(unit)).tobytes()
            units.append(unit)
            prints.append(unit and xxhash.xxh3_128_digest(label.encode() + b"\0" + v.tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.binary()), pa.array(units, pa.binary())],
                                         names=["id", "label", "print", "unit"])


def _cells(pivots: list[bytes], reach: float):
    """Place each vector in its nearest pivot's cell, and as a guest where a neighbour could be."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array([len(u) // 8 for u in batch.column(3).to_pylist()])
            out = []
            for width in np.unique(size):
                rows = np.flatnonzero(size == width)
                units = np.frombuffer(b"".join(batch.column(3).take(pa.array(rows)).to_pylist())).reshape(-1, width)
                # A pivot of another length is cut or filled up: any point serves.
                at = np.zeros((len(pivots), width))
                for i, p in enumerate(pivots):
                    values = np.frombuffer(p)[:width]
                    at[i, :len(values)] = values
                apart = np.maximum(np.sqrt(((at[:, None] - at[None]) ** 2).sum(-1)), 1e-12)
                squares = ((units[:, None] - at[None]) ** 2).sum(-1)
                home = squares.argmin(axis=1)
                # Whatever lies in another cell is at least this far: the triangle
                # inequality, sharpened by the distance between the two pivots.
                border = (squares - squares[np.arange(len(rows)), home][:, None]) / (2 * apart[home])
                row, cell = np.nonzero((border <= reach + 1e-9) | (np.arange(len(pivots)) == home[:, None]))
                out.append((rows[row], cell, home[row] == cell))
            if out:
                row, cell, at_home = (np.concatenate(x) for x in zip(*out))
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(size[row].astype(np.int32)), pa.array(cell.astype(np.int32)), pa.array(at_home)],
                                                 names=["id", "label", "copies", "unit", "width", "cell", "home"])
    return run


def _join_tile(threshold: float):
    """Count each home row's links in one tile, and connect what they link."""
    def run(tile: pa.Table) -> pa.Table:
        left = np.array(tile["side"].to_pylist()) == "home"
        ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
        units = np.frombuffer(b"".join(tile["unit"].to_pylist())).reshape(len(ids), -1)
        links, right = np.zeros(len(ids), np.int64), ~left
        near = units[left] @ units[right].T >= threshold
        near &= ids[left][:, None] != ids[right][None]
        links[left] = near @ copies[right]
        a, b = np.nonzero(near)
        nodes, at = np.unique(ids, return_inverse=True)
        root = nodes[roots(at[left][a], at[right][b], len(nodes))][at]
        used = (links > 0) | (root != ids)
        return pa.table({"id": ids[used], "links": links[used], "root": root[used]})
    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (true for
    that smallest one).  Vectors that are null, empty, zero or hold a null or
    non-finite component, and those with a null label, link with nothing; so do
    vectors of different lengths.  Equal vectors are joined once and counted
    with their number of copies.  Ids are whole numbers and should be unique; a
    row with a null id stays alone.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("string").alias("label"),
                          vectors[vector_col].cast("array<double>").alias("vector"))
    units = cut_lineage(rows.mapInArrow(_unit_vectors, "id long, label string, print binary, unit binary"))
    known = units.filter("print is not null and id is not null")
    copies = cut_lineage(known.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    single = cut_lineage(known.join(copies, "print").filter("id = first").select("id", "label", "copies", "unit").dropDuplicates(["id"]))

    # One pivot for each remainder of a hash, whatever the number of vectors.
    pivots = [r["unit"] for r in single.groupBy(F.pmod(F.xxhash64("unit"), F.lit(PIVOTS)).alias("k")).agg(F.min("unit").alias("unit")).orderBy("k").collect()]
    reach = float(np.sqrt(max(2 - 2 * threshold, 0)))
    placed = cut_lineage(single.mapInArrow(_cells([bytes(p) for p in pivots], reach),
                                           "id long, label string, copies long, unit binary, width int, cell int, home boolean"))
    cell = ["label", "width", "cell"]
    tiles = placed.groupBy(*cell).agg(F.ceil(F.count_if("home") / TILE).alias("rows"), F.ceil(F.count("*") / TILE).alias("columns"))
    sized = placed.join(tiles, cell)
    spread = [F.pmod(F.xxhash64("id"), F.col(n)).alias(at) for n, at in (("rows", "i"), ("columns", "j"))]
    every = {"i": F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"), "j": F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j")}
    keep = [*cell, "id", "copies", "unit"]
    home = sized.filter("home").select(*keep, spread[0], every["j"], F.lit("home").alias("side"))
    seen = sized.filter("rows > 0").select(*keep, every["i"], spread[1], F.lit("seen").alias("side"))
    joined = cut_lineage(home.unionByName(seen).groupBy(*cell, "i", "j").applyInArrow(_join_tile(threshold), "id long, links long, root long"))

    direct = joined.groupBy("id").agg(F.sum("links").alias("links"))
    alike = known.join(copies, "print").select("id", "first", "copies")
    groups = connected_components(joined.select("id", "root").union(alike.select("id", "first")))
    return (units.select("id", "print").join(copies, "print", "left").join(direct.withColumnRenamed("id", "first"), "first", "left")
            .join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col),
                    (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
