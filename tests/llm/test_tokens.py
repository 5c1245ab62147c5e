"""Byte-level BPE and coded id files against the tokenizer libraries, and round trips."""

import base64
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetbar.llm import byte_bpe, id_coder, id_files

ODD = [None, "", " ", "a", "It's  12,000 words.\n\n  Yes", "Éa ñ 東京都、日本 5" * 3, "x\x1c y\x85z", "<|endoftext|> A<|startoftext|>b", "a" * 5000, "\U0001f600 don't"]


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return ranks, tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_texts_encode_as_in_the_library_and_decode_to_themselves(spark, library):
    rows = [(i, t, "extra") for i, t in enumerate(ODD)] + [(1, "", "again")]
    got = byte_bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = ODD[r["doc_id"]] or ""
        ids = np.array(library[1].encode_ordinary(text), "<u4")
        assert (r["n_tokens"], bytes(r["ids"]), bytes(r["decoded"])) == (len(ids), ids.tobytes(), text.encode())


def test_cuts_in_long_texts_change_nothing(library, monkeypatch):
    bpe = byte_bpe.ByteBpe(library[0])
    texts = ["It's a 12 test, isn't   it? \n\n 東京5都、x " * 9, "ab12" * 40, "a   " + " " * 60 + "b" + " " * 70, "\t" * 90 + "'s"]
    want = [library[1].encode_ordinary(t) for t in texts]
    monkeypatch.setattr(byte_bpe, "CHUNK_CHARS", 7)
    monkeypatch.setattr(byte_bpe, "_SPACE_RUN", re.compile(r"[^\S\x1c-\x1f]{5,}"))
    assert [bpe.encode(t) for t in texts] == want


def test_very_long_white_space(library):
    bpe = byte_bpe.ByteBpe(library[0])
    text = "a" + " " * 1_500_000 + "b"
    assert bpe.decode(bpe.encode(text)) == text.encode()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 299), min_size=1, max_size=3000))
def test_coded_blocks_decode_to_their_ids(ids):
    ids = np.array(ids)
    assert (id_coder.decode(id_coder.encode(ids, 300)) == ids).all()


def test_long_block_is_smaller_and_damage_is_noticed():
    ids = np.minimum(np.random.default_rng(3).zipf(1.4, 300_001), 49_407)
    block = id_coder.encode(ids, 49_408)
    assert (id_coder.decode(block) == ids).all() and len(block) < 2 * len(ids)
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode(block[:-9] + b"x" + block[-8:])


def test_id_files_keep_order_and_ids(spark):
    texts = [t for t in ODD if t is not None] + [None, "Thing. The end."]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], id_files.TOKENIZER_FILE))
    df = spark.createDataFrame([(9 * i % 101, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    got = {r["doc_id"]: r for r in id_files.read_documents(spark, id_files.write_ids(df)).collect()}
    start = 0
    for doc, text in sorted((9 * i % 101, t or "") for i, t in enumerate(texts)):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [id_files.END_ID], "<u4")
        assert (got[doc]["start"], got[doc]["n_tokens"], got[doc]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_texts(none).count() == 0
    assert id_files.read_documents(spark, id_files.write_ids(none)).count() == 0
