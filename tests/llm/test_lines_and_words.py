"""Repeated lines, spelling variants and token alignment against brute-force versions."""

import collections
import itertools
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetbar.llm import perfect_hash, repeated_lines, spelling, token_alignment

LOWER = {i: i + 32 for i in range(65, 91)}


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(1)
    shards = [np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in (5000, 1, 0, 70)]
    slots = perfect_hash.Slots([perfect_hash.build(keys, keys) for keys in shards])
    keys, shard = np.concatenate(shards), np.repeat(np.arange(4), [len(s) for s in shards])
    found = slots.find(shard, keys, keys)
    assert sorted(found) == list(range(len(keys)))
    assert all(shard[np.argsort(found)] == shard)


def small_shards(monkeypatch):
    monkeypatch.setattr(perfect_hash, "SHARD_KEYS", 20)
    monkeypatch.setattr(perfect_hash, "PART_BYTES", 1500)


@pytest.mark.parametrize("many_parts", [False, True])
def test_repeated_lines_stay_in_the_first_document(spark, monkeypatch, many_parts):
    if many_parts:
        small_shards(monkeypatch)
    rng = random.Random(3)
    pool = [f"shared line number {i} é" for i in range(150)] + ["short", "", "  ", "123456789", "1234567890"]
    texts = {0: None, 1: "", 2: "\n", 3: "a line of its own"}
    for i in range(4, 80):
        lines = [rng.choice(pool) for _ in range(rng.randint(1, 30))]
        texts[i] = "\n".join(f" \t{x.upper() if 'é' not in x else x}\r" if rng.random() < 0.3 else x for x in lines)
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    held = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[40], (None, texts[40], "x")], "doc_id long, text string, n_lines string").repartition(3)
    got = repeated_lines.drop_repeated_lines(docs).collect()
    assert len(got) == len(rows) + 2
    dropped = 0
    for r in got:
        if r["doc_id"] is None:
            assert r["text"] == texts[40] and r["n_dropped"] == 0
            continue
        lines = (texts[r["doc_id"]] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(held[key(x)]) == r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"], r["text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        dropped += r["n_dropped"]
    assert dropped > 100


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abcdeé") for _ in range(rng.randint(5, 9))): rng.randint(3, 40) for _ in range(60)}
    for word, n in list(words.items()):
        for _ in range(4):
            at, letter = rng.randrange(len(word)), rng.choice("abcé")
            words.setdefault(rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]]), n * rng.randint(1, 9))
    words |= {"garden": 200, "gardens": 30, "gardensq": 5}
    tokens = [w.replace("a", "A") if i % 2 else w for w, n in words.items() for i in range(n)]
    rng.shuffle(tokens)
    docs = [(i, " 7,".join(tokens[i::50]), 1) for i in range(50)] + [(90, None, 1), (91, "", 1)]
    known = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    form = {w: v for w, v in form.items() if known[v] >= 5 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {r["word"]: r for r in spelling.spelling_variants(spark.createDataFrame(docs, "doc_id long, text string, n int")).collect()}
    assert got.keys() == known.keys() and len(form) > 20 and any(form.get(v) for v in form.values())
    for w, r in got.items():
        assert (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) == (form.get(w), root(w), known[w], len(near[w]), known.get(form.get(w)))


ODD = [None, "", " ", "a ", "a▁b", "x　 y   z\n \n  ", "<|endoftext|> <s> é ü  東京 \U0001f600 \x00 b", "  a\t\t  ", "don't 'll  1234 567\x85 x"]


@pytest.mark.parametrize("many_parts", [False, True])
def test_token_alignment_equals_a_walk_over_both(spark, monkeypatch, many_parts):
    if many_parts:
        small_shards(monkeypatch)
        monkeypatch.setattr(token_alignment, "HELD_PAIRS", 50)
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice(["the", "house", "étoile", "Wasserfall", "unbelievable!", "3.14", "xqzt", "\n"]) for _ in range(40)) for _ in range(20)]
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    with open(os.path.join(folder, token_alignment.BYTE_FILE), encoding="utf-8") as x, open(os.path.join(folder, token_alignment.PIECE_FILE), "rb") as y:
        spell = token_alignment.Pair(x.read(), y.read()).spell
    want, counts = {}, collections.Counter()
    for i, text in enumerate(texts):
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        spelt = [[spell(np.array([t] * (side == 0), int), np.array([t] * (side == 1), int))[side] for t in ids[side]] for side in (0, 1)]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelt):
            ids, spelt = [[], []], [[], []]
        ends = [list(itertools.accumulate(map(len, s))) for s in spelt]
        starts = [[0, *e[:-1]] for e in ends]
        links = [(x, y) for x, s, e in zip(ids[0], starts[0], ends[0]) for y, t, f in zip(ids[1], starts[1], ends[1]) if s < f and t < e]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(t) for t, e in zip(ids[s], ends[s]) if low < e <= high) for s in (0, 1)) for low, high in zip([0, *cuts], cuts)]
        counts.update(links)
        want[i] = (*map(len, ids), ";".join(groups), links)
    top = collections.Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    got = token_alignment.align_tokens(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_a int").repartition(3)).collect()
    assert len(got) == len(texts)
    for r in got:
        n_a, n_b, groups, links = want[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_links"]) == (n_a, n_b, groups, len(links))
        assert r["n_groups"] == len(list(filter(None, groups.split(";"))))
        assert (r["n_best"], r["count_sum"]) == (sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links))
    assert want[4][0] == 0 and want[6][0] > 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert spelling.spelling_variants(none).count() == 0
    assert token_alignment.align_tokens(none).count() == 0
