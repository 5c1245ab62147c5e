"""Byte-level BPE: text to token ids with a local rank file, and ids back to raw bytes."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetbar.llm.common import slices

#: The split pattern that belongs to the public rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Longer texts are cut near every multiple of this many characters.
CHUNK_CHARS = 100_000
#: White space in longer runs than this is encoded apart: the look-ahead of the
#: split pattern keeps one stack entry for each of its characters.
MAX_SPACE_RUN = 100_000

#: A white-space character after a visible one always starts a new match, and so
#: does ASCII punctuation or a digit after a letter; no match spans such a place.
_BOUNDARY = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \n\r\t])|(?<=[A-Za-zà-öぁ-ゖ一-鿿])(?=[0-9!-&(-/:-@])")
_SPACE_RUN = re.compile(r"[^\S\x1c-\x1f]{%d,}" % MAX_SPACE_RUN)


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._words = tiktoken.Encoding("text", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._piece = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text, the same as encoding it in one piece."""
        if len(text) <= CHUNK_CHARS:
            return self._words.encode_ordinary(text)
        ids: list[int] = []
        done = 0
        for run in _SPACE_RUN.finditer(text):
            # In a run before a visible character the pattern matches all but the
            # last white-space character as one piece; at the text's end, all.
            stop = run.end() - (run.end() < len(text))
            ids += self._encode_chunks(text[done:run.start()])
            ids += self._piece.encode_ordinary(text[run.start():stop])
            done = stop
        return ids + self._encode_chunks(text[done:])

    def _encode_chunks(self, text: str) -> list[int]:
        ids: list[int] = []
        start = 0
        while start < len(text):
            cut = _BOUNDARY.search(text, start + CHUNK_CHARS) if len(text) - start > CHUNK_CHARS else None
            stop = cut.start() if cut else len(text)
            ids += self._words.encode_ordinary(text[start:stop])
            start = stop
        return ids

    def decode(self, ids) -> bytes:
        """The raw bytes of token ids, which need not be valid UTF-8."""
        return self._words.decode_bytes(ids)


@functools.lru_cache(maxsize=4)
def load(path: str, data: bytes) -> ByteBpe:
    """One encoder per worker process and rank file."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    return ByteBpe(ranks)


def encode_texts(docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``id_col``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded`` (the bytes the ids stand for).  A null or empty
    text has no tokens; repeated rows are encoded each; other columns are
    ignored.  ``rank_file`` defaults to the multilingual file in the folder
    that TOKENIZER_DIR names.  It is read once where the job is built and sent
    along (under 1 MB), so executors need no copy.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as f:
        data = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path, shared.value)
        for rows, texts in slices(batches, max_bytes=2 << 20):
            counts, ids, decoded = [], [], []
            for text in texts.to_pylist():
                tokens = bpe.encode(text)
                counts.append(len(tokens))
                ids.append(np.asarray(tokens, dtype="<u4").tobytes())
                decoded.append(bpe.decode(tokens))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                names=["id", "n_tokens", "ids", "decoded"])

    picked = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", picked.schema["id"].dataType), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_col)
