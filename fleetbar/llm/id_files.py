"""Token ids of a corpus as coded blocks in a table, in document order."""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetbar.llm import id_coder
from fleetbar.llm.common import from_bytes, slices, text_bytes, words_of
from fleetbar.session import work_root

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Ids in a block; whole documents only, so a longer one makes a longer block.
BLOCK_IDS = 1 << 20

#: Words whose ids a worker remembers, about 150 MB; beyond that it starts anew.
KNOWN_WORDS = 500_000
#: Words encoded as one text.
TOGETHER = 500

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@functools.lru_cache(maxsize=2)
def _tokenizer(data: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(data)


@functools.lru_cache(maxsize=2)
def _known(tokenizer: Tokenizer) -> tuple[dict[str, bytes], np.ndarray]:
    """The ids of the words that this worker has encoded, and which ids end a word."""
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    return {}, ends


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """The 64-bit ids of each word; many words of letters are encoded as one text."""
    known, ends = _known(tokenizer)
    if len(known) > KNOWN_WORDS:
        known.clear()
    fresh = [w for w in words if w not in known]
    plain = [w for w in fresh if w.isalpha()]
    runs = [plain[i:i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
    for run, found in zip(runs, tokenizer.encode_batch_fast([" ".join(run) for run in runs], add_special_tokens=False)):
        ids = np.array(found.ids, np.int64)
        stops = (np.flatnonzero(ends[ids]) + 1) * 8
        # Every word ends at least once, so with as many ends as words each has its own.
        if len(stops) == len(run):
            raw = ids.tobytes()
            known.update((w, raw[a:b]) for w, a, b in zip(run, [0, *stops.tolist()], stops.tolist()))
    rest = [w for w in fresh if w not in known]
    known.update((w, np.array(e.ids, np.int64).tobytes()) for w, e in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)))
    return [known[w] for w in words]


def token_ids(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a run of texts without special tokens, and the texts' offsets in them.

    The tokenizer lower-cases, drops white space and never joins what white
    space parts, so each distinct word is encoded once.  Sentence marks between
    a letter and white space are a word of their own to it, so they are split off first.
    Texts that may name a special token keep their letters' case.
    """
    if not pc.any(pc.match_substring(texts, "<|")).as_py():
        raw, offsets = text_bytes(texts)
        texts = from_bytes(_LOWER[raw], offsets)
    texts = pc.replace_substring_regex(texts, r"([a-zß-öø-ÿ])([.,;:!?)]+\s)", r"\1 \2")
    words, codes, bounds = words_of(texts)
    found = _encode_words(tokenizer, words)
    size = np.fromiter(map(len, found), np.int64, len(found)) // 8
    flat = np.frombuffer(b"".join(found), np.int64)
    first = np.concatenate([[0], np.cumsum(size)])
    ends = np.concatenate([[0], np.cumsum(size[codes])])
    at = np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], size[codes])
    return flat[at], ends[bounds]


def write_ids(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> str:
    """Encode all texts, end each with ``END_ID``, and write the ids in ascending id order.

    Returns the path of the written table in the shared folder: one row per
    block with its ``part``, the ids before it in the part (``start``), its
    documents (``docs``, ``sizes``) and the coded ids (``block``).  A null or
    empty text has the end id alone; a null id comes first.  The tokenizer file
    (a few MB) is read where the job is built and sent along.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        part, start, size = TaskContext.get().partitionId(), 0, 0
        held: list[np.ndarray] = []
        names: list[int | None] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([start]), pa.array([len(ids)]), pa.array([names], pa.list_(pa.int64())),
                 pa.array([[len(x) for x in held]], pa.list_(pa.int64())), pa.array([id_coder.encode(ids, tokenizer.get_vocab_size())], pa.binary())],
                names=["part", "start", "n", "docs", "sizes", "block"])

        for rows, texts in slices(batches):
            ids, bounds = token_ids(tokenizer, texts)
            for name, a, b in zip(rows.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                if held and size + b - a >= BLOCK_IDS:
                    yield block()
                    start, size, held, names = start + size, 0, [], []
                held.append(np.append(ids[a:b], END_ID))
                names.append(name)
                size += b - a + 1
        if held:
            yield block()

    path = f"{work_root(docs.sparkSession)}/token-ids-{uuid.uuid4().hex}"
    (docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(run, "part long, start long, n long, docs array<long>, sizes array<long>, block binary").write.parquet(path))
    return path


def read_documents(spark: SparkSession, path: str, id_name: str = "doc_id") -> DataFrame:
    """Decode a table of blocks: each document's place among all ids, length and checksum."""
    blocks = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, start, names, sizes, block = (batch.column(i)[row].as_py() for i in range(5))
                ids = id_coder.decode(block).astype("<u4")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[b - n:b].tobytes()) for n, b in zip(sizes, ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(sizes)), pa.array(names, pa.int64()), pa.array(start + ends - sizes),
                                                  pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                                                 names=["part", "id", "place", "n_tokens", "ids_crc32"])

    read = blocks.select("part", "start", "docs", "sizes", "block").mapInArrow(run, "part long, id long, place long, n_tokens long, ids_crc32 long")
    # One row per part, however many documents there are.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return read.join(parts, "part").select(F.col("id").alias(id_name), (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
