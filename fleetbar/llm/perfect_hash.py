"""Minimal perfect hashing of large key sets, in shards that are built apart and probed together.

A shard numbers its ``n`` distinct keys 0 to ``n - 1`` with about three bits a
key.  Each level is a bit array in which a key sets its bit if no other key of
the level falls on it; the others go on to the next level.  A key's number is
the count of set bits before its own.  Keys outside the set may get a number
too, so callers keep a fingerprint or the key itself beside their values.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbar.llm.common import cut_lineage

#: Keys in a shard, on average; one task builds one shard at a time.
SHARD_KEYS = 1 << 20
#: Bytes of shards that a worker holds at once.
PART_BYTES = 128 << 20
#: Bits for each key that enters a level.
_ROOM = 1.6


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places(keys: np.ndarray, more: np.ndarray, level: int) -> np.ndarray:
    return scramble(keys + scramble(more + np.uint64(level + 1)))


def build(keys: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit arrays of all levels in one, and each level's size in bits.

    A key is a pair of 64-bit values (``keys[i]``, ``more[i]``); pairs must be distinct.
    """
    words, sizes = [], []
    while len(keys):
        size = math.ceil(len(keys) * _ROOM / 64) * 64
        at = (_places(keys, more, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        left = ~alone[at]
        keys, more = keys[left], more[left]
    return np.concatenate([np.zeros(0, np.uint64), *words]), np.array(sizes, np.int64)


class Slots:
    """The numbers of keys over several shards; those of the first shard come first."""

    def __init__(self, shards: list[tuple[np.ndarray, np.ndarray]]):
        depth = max((len(sizes) for _, sizes in shards), default=0)
        self._sizes = np.zeros((len(shards), depth), np.int64)
        for row, (_, sizes) in zip(self._sizes, shards):
            row[:len(sizes)] = sizes
        ends = np.cumsum(self._sizes.ravel()).reshape(self._sizes.shape)
        self._starts = ends - self._sizes
        self._words = np.concatenate([np.zeros(0, np.uint64), *(words for words, _ in shards)])
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    def find(self, shard: np.ndarray, keys: np.ndarray, more: np.ndarray) -> np.ndarray:
        """Each key's number, or -1 for keys that surely are in no shard."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level in range(self._sizes.shape[1]):
            left = left[self._sizes[shard[left], level] > 0]
            at = (_places(keys[left], more[left], level) % self._sizes[shard[left], level].astype(np.uint64)).astype(np.int64) + self._starts[shard[left], level]
            word, bit = self._words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[left[hit]] = self._before[at[hit] >> 6] + np.bitwise_count(lower)
            left = left[~hit]
        return found


def shards_of(rows: int) -> int:
    """How many shards hold ``rows`` keys."""
    return max(math.ceil(rows / SHARD_KEYS), 1)


def build_shards(rows: DataFrame) -> DataFrame:
    """One row per ``shard`` of ``rows``: its bit arrays, and all other columns in the order of the keys' numbers.

    ``rows`` has the long columns ``shard``, ``key`` and ``more``; others are whole numbers too.
    ``more`` stays as a fingerprint.
    """
    names = [c for c in rows.columns if c not in ("shard", "key")]

    def run(group: pa.Table) -> pa.Table:
        keys, more = (group[c].to_numpy().view(np.uint64) for c in ("key", "more"))
        words, sizes = build(keys, more)
        order = np.argsort(Slots([(words, sizes)]).find(np.zeros(len(keys), np.int64), keys, more))
        arrays = {"words": words, "sizes": sizes} | {c: group[c].to_numpy()[order] for c in names}
        return pa.table({"shard": group["shard"][:1]} | {c: pa.array([x.tobytes()], pa.binary()) for c, x in arrays.items()})

    return cut_lineage(rows.groupBy("shard").applyInArrow(run, ", ".join(["shard long", *(f"{c} binary" for c in ["words", "sizes", *names])])))


def parts(shards: DataFrame) -> list[list[int]]:
    """The shards in groups of at most ``PART_BYTES`` (a larger shard is a group of its own)."""
    size = sum((F.length(c) for c in shards.columns if c != "shard"), F.lit(0))
    groups, held = [[]], 0
    for shard, n in shards.select("shard", size.alias("n")).orderBy("shard").collect():
        if groups[-1] and held + n > PART_BYTES:
            groups, held = [*groups, []], 0
        groups[-1].append(shard)
        held += n
    return groups


class Part:
    """Some shards in memory: the numbers of their keys, and their arrays end to end."""

    def __init__(self, shards: DataFrame, wanted: list[int], types: dict[str, str]):
        rows = shards.filter(F.col("shard").isin(wanted)).orderBy("shard").collect()
        self._bits = [(bytes(r["words"]), bytes(r["sizes"])) for r in rows]
        self.shards = np.array([r["shard"] for r in rows], np.int64)
        self.arrays = {name: np.frombuffer(b"".join(bytes(r[name]) for r in rows), dtype) for name, dtype in types.items()}
        self._slots = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_slots": None}

    def find(self, shard: np.ndarray, keys: np.ndarray, more: np.ndarray) -> np.ndarray:
        """Each key's place in ``arrays``, or -1 for keys that surely are in no shard of this part."""
        if self._slots is None:
            self._slots = Slots([(np.frombuffer(w, np.uint64), np.frombuffer(s, np.int64)) for w, s in self._bits])
        found = np.full(len(keys), -1, np.int64)
        if len(self.shards):
            at = np.minimum(np.searchsorted(self.shards, shard), len(self.shards) - 1)
            here = np.flatnonzero(self.shards[at] == shard)
            found[here] = self._slots.find(at[here], keys[here], more[here])
        return found
