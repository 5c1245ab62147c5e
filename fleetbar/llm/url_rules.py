"""URL filter rules in a sorted digest array.

A rule is a host with a path prefix.  The array holds the sorted 64-bit hashes
of all rules, with the rules' strings behind them.  Workers map the file into
memory, probe whole batches by binary search, and compare the stored string of
each hit, so a hash collision can't decide.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbar.session import work_root

#: Largest rule file that is sent to every executor; a longer list is an error.
MAX_FILE_BYTES = 1 << 30

#: A small policy: French pages of .com hosts, all of .org but two sections.
DEFAULT_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/"),
                 ("block", "example.org/en/1"), ("block", "com/de/"))


class DigestArray:
    """Sorted hashes with their strings, in one buffer: count, hashes, string offsets, strings."""

    def __init__(self, buffer: np.ndarray):
        n = int(buffer[:8].view(np.int64)[0])
        self.digests = buffer[8:8 + 8 * n].view(np.uint64)
        self.offsets = buffer[8 + 8 * n:16 + 16 * n].view(np.int64)
        self.strings = buffer[16 + 16 * n:]

    @staticmethod
    def pack(entries: dict[str, str]) -> bytes:
        """The buffer for a mapping of keys to values."""
        rows = sorted((xxhash.xxh64_intdigest(k), f"{k}\t{v}".encode()) for k, v in entries.items())
        ends = np.cumsum([0] + [len(s) for _, s in rows], dtype=np.int64)
        return b"".join([np.int64(len(rows)).tobytes(), np.array([d for d, _ in rows], np.uint64).tobytes(),
                         ends.tobytes(), *(s for _, s in rows)])

    def find(self, keys: list[str]) -> dict[str, str]:
        """The values of those keys that the array holds."""
        if not keys or not len(self.digests):
            return {}
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, digests)
        found = {}
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == digests).tolist():
            j = int(at[i])
            while j < len(self.digests) and self.digests[j] == digests[i]:
                key, value = bytes(self.strings[self.offsets[j]:self.offsets[j + 1]]).decode().rsplit("\t", 1)
                if key == keys[i]:
                    found[key] = value
                    break
                j += 1
        return found


def pack_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """A digest array of ``(verdict, host/path)`` rules; each host also lists its rules' path lengths."""
    entries, lengths = {}, defaultdict(set)
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        if not slash:
            raise ValueError(f"rule {rule!r} has no path")
        entries[rule] = verdict
        lengths[host].add(len(path) + 1)
    return DigestArray.pack(entries | {host: ",".join(map(str, sorted(n))) for host, n in lengths.items()})


def judge(array: DigestArray, urls: list[tuple[str, str]]) -> list[str | None]:
    """The longest rule that fits each (host, path)."""
    def suffixes(host: str) -> list[str]:
        parts = host.split(".")
        return [".".join(parts[i:]) for i in range(len(parts))]

    hosts = {host: suffixes(host) for host in {h for h, _ in urls}}
    known = {k: [int(n) for n in v.split(",")] for k, v in array.find(list({s for x in hosts.values() for s in x})).items()}
    tried = [[s + path[:n] for s in hosts[host] for n in known.get(s, ()) if n <= len(path)] for host, path in urls]
    rules = array.find(list({t for x in tried for t in x}))
    return [max((t for t in x if t in rules), key=len, default=None) for x in tried]


def _share(spark: SparkSession, data: bytes) -> str:
    """Put the rule file into the shared folder; Spark fetches it once for each executor."""
    if len(data) > MAX_FILE_BYTES:
        raise ValueError(f"the rules take {len(data)} bytes; at most {MAX_FILE_BYTES} are sent to executors")
    name = f"url-rules-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work_root(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = DEFAULT_RULES, otherwise: str = "allow",
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's.  Returns ``id_col``, ``host`` (between the first ``://`` and the
    next ``/``, ``?`` or ``#``, A-Z lower-cased), ``path`` (from there up to
    ``?`` or ``#``), ``rule`` (null if none fits) and ``verdict`` (the rule's,
    else ``otherwise``).  A null URL or one without ``://`` has an empty host
    and path and fits no rule.
    """
    rules = list(rules)
    data = pack_rules(rules)
    verdicts = {rule: verdict for verdict, rule in rules}
    name = _share(pages.sparkSession, data)
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = pages[url_col].cast("string")
    rows = pages.select(pages[id_col].alias("id"),
                        F.coalesce(F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")).alias("host"),
                        F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")).alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = DigestArray(np.memmap(SparkFiles.get(name), np.uint8, "r"))
        for batch in batches:
            found = judge(array, list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()),
                                              pa.array([verdicts[r] if r else otherwise for r in found], pa.string())],
                                             names=["id", "host", "path", "rule", "verdict"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)
