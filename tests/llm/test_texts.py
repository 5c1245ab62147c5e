"""Language, toxicity, quality, near duplicates, benchmark items and personal data over small made-up tables."""

import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetbar.llm import components, decontaminate, language_id, near_duplicates, perplexity, sanitize, toxicity, url_rules, vector_join
from fleetbar.llm.common import cut_lineage, hash_filter, may_be_in
from fleetbar.llm.components import connected_components

WORDS = {"en": "the house of water and light was over there with them", "de": "das schöne haus über dem wasser und licht war dort",
         "fr": "la maison près de cette eau était là avec eux"}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def pieces(scores):
    """Every maximal segment, by recursion on the best one."""
    if not len(scores) or max(scores) <= 0:
        return []
    total = lambda a, b: sum(scores[a:b])
    a, b = max(((a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), key=lambda x: (total(*x), x[0] - x[1]))
    return pieces(scores[:a]) + [(a, b)] + [(x + b, y + b) for x, y in pieces(scores[b:])]


def test_segments_equal_repeated_search_for_the_best():
    rng = random.Random(5)
    for _ in range(200):
        scores = np.array([rng.choice([-3.1, -1.3, -0.7, 1.1, 2.3, 4.9]) + rng.random() / 100 for _ in range(rng.randint(0, 14))])
        assert [(a, b) for a, b, _ in toxicity.segments(scores)] == pieces(list(scores))


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, 40), lang) for i, lang in enumerate(list(WORDS) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(docs)
    fresh = [(i, prose(rng, lang, 15), lang) for i, lang in enumerate(list(WORDS) * 5)] + [(90, None, None), (91, "12 !?", None), (92, "", None), (92, "", None), (None, "das haus", "de")]
    got = language_id.identify(spark.createDataFrame(fresh, "doc_id long, text string, score string"), model).collect()
    assert len(got) == len(fresh)
    for r, (_, text, lang) in zip(sorted(got, key=lambda r: (r["doc_id"] is None, r["doc_id"])), fresh):
        assert r["lang_pred"] == (lang or "und") and 0 <= r["score"] <= 1
    nothing = language_id.learn(docs.filter("false"))
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}


def kept_languages(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}


def test_short_texts_with_letters_stay(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, lang, 40), lang) for i, lang in enumerate(list(WORDS) * 10)]
    short = [(100, "Re.", "en"), (101, "A.", "en"), (102, "I. A.", "fr"), (103, "12 !?", "en"), (104, None, "en")]
    assert kept_languages(spark, rows + short) == {*range(30), 100, 101, 102}


def test_gibberish_with_a_language_label_goes(spark):
    rng = random.Random(12)
    rows = [(i, prose(rng, lang, 40), lang) for i, lang in enumerate(list(WORDS) * 10)]
    # Random letters, made up for the test, each text stored twice.
    noise = ["".join(rng.choice("bcdfghjklmnpqrstvwxz ") for _ in range(200)) for _ in range(5)] * 2
    assert kept_languages(spark, rows + [(100 + i, t, "en") for i, t in enumerate(noise)]) == set(range(30))


def test_toxic_texts_held_out(spark):
    rng = random.Random(2)
    # Invented insults mark the toxic texts.
    make = lambda bad: prose(rng, "en", 30) + (" blorgface vilezork" if bad else "") + " " + prose(rng, "en", 20)
    rows = [(i, make(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(1000, None, 1), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs)
    fresh = spark.createDataFrame([(i, make(i % 2 == 0)) for i in range(60)] + [(61, None), (63, "")], "doc_id long, text string")
    for r in toxicity.score_texts(fresh, model).collect():
        assert (r["score"] >= 0.3) == (r["doc_id"] % 2 == 0)
        assert bool(r["passages"]) == (r["doc_id"] % 2 == 0)
        assert not r["passages"] or r["passages"][0]["start"] == 30
    blank = toxicity.learn(docs.withColumn("toxic", docs["toxic"] * 0))
    assert all(r["score"] < 0.3 for r in toxicity.score_texts(fresh, blank).collect())


def smoothed(counts):
    """Modified Kneser-Ney over a dense table with one axis per position."""
    lower = smoothed((counts > 0).sum(axis=0)) if counts.ndim > 1 else np.full(len(counts), 1 / len(counts))
    n = [max(int((counts == k).sum()), 1) for k in range(5)]
    y = n[1] / (n[1] + 2 * n[2])
    taken = np.array([0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k) for k in (1, 2, 3))])[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    return np.where(total > 0, (counts - taken + taken.sum(axis=-1, keepdims=True) * lower) / np.maximum(total, 1), lower)


def test_kneser_ney_equals_a_dense_table_and_sums_to_one(spark):
    counts = np.random.default_rng(4).poisson(0.02, [perplexity.SYMBOLS] * 3)
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(counts.ravel())], "gram int, n long")
    got = np.array([r["p"] for r in perplexity.kneser_ney(rows, 3).orderBy("gram").collect()]).reshape(counts.shape)
    assert np.allclose(got, smoothed(counts)) and np.allclose(got.sum(axis=-1), 1)


def test_gram_counts(spark):
    docs = spark.createDataFrame([("abcdefab", True), ("abcdeX", False), ("abc", True), ("", True), (None, False), ("abcde", True)], "text string, trusted boolean")
    got = sorted(r["n"] for r in perplexity.count_grams(docs.repartition(2)).collect())
    assert got == [0, 1, 1, 1, 2]


def test_quality(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, "en", 60), "en", True) for i in range(100)] + [(200, "$$$ BUY!!! #### NOW!!! %%%% " * 9, "en", None), (201, None, None, None), (202, "ab", "xx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, trusted boolean")
    kept = {r["doc_id"]: r["kept"] for r in perplexity.classify_quality(docs, "trusted").collect()}
    assert not kept[200] and kept[201] and kept[202] and sum(kept[i] for i in range(100)) >= 99


def groups(n, links):
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(60, i) for i in range(61, 90)] + [(95, 95), (99, 97)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert [got.get(i, i) for i in range(100)] == groups(100, links)


def test_few_links_are_written_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "cut_lineage", lambda df: written.append(cut_lineage(df)) or written[-1])
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long").repartition(7)
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} and len(written) == 1


def test_components_of_links_that_no_task_holds_together(spark, monkeypatch):
    def one_by_one(batches):
        return (out for batch in batches for i in range(len(batch)) for out in contract([batch.slice(i, 1)]))

    contract = components._contract
    monkeypatch.setattr(components, "_contract", one_by_one)
    links = [(i, i + 1) for i in range(20)] + [(30, i) for i in range(31, 40)] + [(45, 45), (49, 47), (47, 49)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert [got.get(i, i) for i in range(50)] == groups(50, links)


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "two words", "TWO words", "one"]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(500)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, sign int")
    got = {r["doc_id"]: r for r in near_duplicates.group_near_duplicates(docs, 3, 0.85).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == groups(len(texts), links)
    assert all(got[i]["n_shingles"] == len(s) and got[i]["kept"] == (got[i]["component_id"] == i) for i, s in enumerate(sets))


def test_a_tile_links_like_all_pairs(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS", 7)
    rng = np.random.default_rng(3)
    sets = [set(rng.choice(30, 24, replace=False).tolist()) for _ in range(40)] + [{99}, {99}, {100}]
    tile = pa.table({"key": pa.array(range(len(sets))), "shingles": pa.array([sorted(s) for s in sets], pa.list_(pa.int64()))})
    found = near_duplicates._link_tile(75)(tile).to_pydict()
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert dict(zip(found["a"], found["b"])) == {i: g for i, g in enumerate(group) if i != g}


def test_bitmaps_differ_no_more_than_their_sets():
    rng = np.random.default_rng(3)
    for n in (0, 1, 40, 600, 5000):
        a = rng.integers(0, 2**64, n, np.uint64)
        b = np.concatenate([a[n // 9:], rng.integers(0, 2**64, n // 7, np.uint64)])
        differ = np.bitwise_count(near_duplicates.parity_bitmap(a) ^ near_duplicates.parity_bitmap(b)).sum()
        assert differ <= len(np.setxor1d(a, b))


def test_a_source_joins_all_its_edited_copies(spark):
    rng = random.Random(8)
    source = [f"w{i}" for i in range(200)]
    texts = [" ".join(source)]
    for i in range(400):
        copy = list(source)
        # Five changed words that share no shingle: like the source to 0.86, like another copy to about 0.74.
        for at in rng.sample(range(2, 198, 3), 5):
            copy[at] = f"x{i}y{at}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(docs, words=3, threshold=0.85).collect()
    assert len(got) == 401 and {r["component_id"] for r in got} == {0}


def test_common_shingles_of_a_large_corpus_stand_out(spark):
    docs = spark.createDataFrame([(f"it is said a{i} b{i} c{i}" if i % 50 else f"so they say d{i}",) for i in range(20_000)], "text string").repartition(40)
    counts = near_duplicates.crowding(docs, 3)
    often, seldom, once = (next(near_duplicates.shingle_sets(pa.array([text]), 3))[0] for text in ("it is said", "so they say", "a1 b1 c1"))
    held = [int(counts[int(x) % near_duplicates.BINS]) for x in (often, seldom, once)]
    assert counts.sum() == 19_600 * 4 + 400 * 2 and held[0] >= 19_600 and 400 <= held[1] < 500 and 1 <= held[2] < 10


def test_hash_filter_loses_no_hash(spark):
    hashes = np.random.default_rng(2).integers(0, 2**64, 20_000, np.uint64)
    words = hash_filter(spark.createDataFrame([(int(x),) for x in hashes[:10_000].view(np.int64)], "hash long"))
    found = may_be_in(words, hashes)
    assert found[:10_000].all() and found[10_000:].sum() < 100


def test_rows_that_share_an_id_join_their_copies(spark):
    one, other = "an old mill by the river", "rain fell on seven quiet hills"
    docs = spark.createDataFrame([(1, one), (2, one), (2, other), (3, other), (None, one), (4, None)], "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(docs, words=3, threshold=0.85).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (1, 1, True), (2, 1, False), (2, 1, False), (3, 1, False), (4, 4, True)]


def test_edited_copies_of_every_text_under_a_shared_id(spark):
    one, other = ([f"{x}{i}" for i in range(100)] for x in "pq")
    edited = lambda words: " ".join(words[:-1] + ["changed"])
    docs = spark.createDataFrame([(1, " ".join(one)), (1, " ".join(other)), (2, edited(one)), (3, edited(other))], "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(docs, words=3, threshold=0.85).collect()
    assert {r["component_id"] for r in got} == {1}


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "TILE", 16)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(20, 6))
    vectors = [(v + rng.normal(scale=0.07, size=6)).tolist() for v in base for _ in range(5)] + [base[0].tolist()] * 3
    labels = [int(i) % 2 for i in range(len(vectors))]
    odd = [(None, 1), ([0.0] * 6, 1), ([float("nan")] * 6, 1), ([1.0, None], 1), (vectors[0], None), ([], 1), ([1.0, 2.0], 0)]
    rows = [(i, v, x, 0) for i, (v, x) in enumerate([*zip(vectors, labels), *odd])]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(range(len(vectors)), 2) if labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    got = {r["vec_id"]: r for r in vector_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies int")).collect()}
    assert [got[i]["component_id"] for i in range(len(rows))] == groups(len(rows), links)
    assert [got[i]["n_links"] for i in range(len(rows))] == [sum(i in pair for pair in links) for i in range(len(rows))] and links


def test_benchmark_items_inside_long_texts(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([5, 12, 30, 80, 200])] + [(7, None), (8, "too short"), (2, None)]
    docs = [(i, f"{text(400)}, {items[i][1].upper()}! {text(3000)}", 1) for i in range(5)] + [(5, text(3000), 1), (6, None, 1), (7, "", 1), (None, items[1][1], 1)]
    half = items[4][1].split()[:100]
    docs.append((9, " ".join(half), 1))
    found = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string, item int"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(5)]


# Addresses, numbers and the name below are made up.
PRIVATE = "Write to a.b@mail.example.com, or 10.0.0.1; not 300.1.1.1. Card 4111 1111 1111 1111, phone +1 (555) 010-9999."


def test_personal_data(spark):
    docs = spark.createDataFrame([(1, PRIVATE, 0), (2, None, 0), (3, "é 10.0.0.2", 0), (3, "é 10.0.0.2", 0), (4, "1" * 20_000 + "@", 0)], "doc_id long, text string, spans int")
    found = {(r["doc_id"], tuple((s["kind"], s["start"], s["end"]) for s in r["spans"])) for r in sanitize.personal_spans(docs).collect()}
    at = lambda kind, value: (kind, PRIVATE.index(value), PRIVATE.index(value) + len(value))
    assert found == {(1, (at("email", "a.b@mail.example.com"), at("ip", "10.0.0.1"), at("card", "4111 1111 1111 1111"), at("phone", "+1 (555) 010-9999"))),
                     (2, ()), (3, (("ip", 2, 10),)), (4, ())}
    clean = {r["doc_id"]: r["text"] for r in sanitize.sanitize_texts(docs).collect()}
    assert clean[1] == "Write to <email>, or <ip>; not 300.1.1.1. Card <card>, phone <phone>." and clean[2] is None and clean[3] == "é <ip>"


def test_terms_that_reveal_an_entity(spark):
    rng = random.Random(10)
    rows = [(i, f"{prose(rng, 'en', 9)} Zebulonia k.z@mail.example.com {prose(rng, 'en', 9)}") for i in range(5)]
    rows += [(i, prose(rng, "en", 30)) for i in range(10, 400)] + [(900, "Yesterday zebulonia was there")]
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "term"] for r in sanitize.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[900] == [(10, 19)] and all(len(found[i]) == 1 for i in range(5)) and not any(found[i] for i in range(10, 400))


def test_stored_copies_hide_no_revealing_term(spark):
    rng = random.Random(10)
    rows = [(i, f"{prose(rng, 'en', 9)} Zebulonia k.z@mail.example.com {prose(rng, 'en', 9)}") for i in range(5)]
    rows += [(i, prose(rng, "en", 30)) for i in range(10, 400)] + [(900, "Yesterday zebulonia was there")]
    docs = spark.createDataFrame([(i + 1000 * copy, text) for i, text in rows for copy in range(20)], "doc_id long, text string")
    found = {r["doc_id"] for r in sanitize.personal_spans(docs).collect() if any(s["kind"] == "term" for s in r["spans"])}
    assert found == {i + 1000 * copy for i in (0, 1, 2, 3, 4, 900) for copy in range(20)}


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.Example.org/en/12?x#y", "www.example.org", "/en/12", "example.org/en/1", "block"), ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://a.com/de/1", "a.com", "/de/1", "com/de/", "block"), ("http://a.com/fr/", "a.com", "/fr/", "com/fr/", "allow"), ("http://com.net/fr/", "com.net", "/fr/", None, "allow"),
    ("http://x.org", "x.org", "", None, "allow"), ("http://x.org?a=://b.com/de/", "x.org", "", None, "allow"), ("x.org/a", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_url_rules(spark, url, host, path, rule, verdict):
    got = url_rules.filter_urls(spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")).collect()
    assert [tuple(r) for r in got] == [(1, host, path, rule, verdict)]


def test_colliding_digests_are_told_apart(monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda x: 7)
    array = url_rules.DigestArray(np.frombuffer(url_rules.DigestArray.pack({"a": "1", "b": "2"}), np.uint8))
    assert array.find(["b", "c", "a"]) == {"a": "1", "b": "2"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int, trusted boolean")
    assert near_duplicates.group_near_duplicates(docs).count() == 0
    assert toxicity.score_texts(docs, toxicity.learn(docs)).count() == 0
    assert perplexity.classify_quality(docs, "trusted").count() == 0
    assert sanitize.sanitize_texts(docs).count() == 0
    assert decontaminate.find_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert vector_join.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert url_rules.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_url_rules_from_a_generator(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, None)], "page_id long, url string")
    rules = (rule for rule in [("block", "net/x")])
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.filter_urls(pages, rules).collect()}
    assert got == {1: ("net/x", "block"), 2: (None, "allow")}


def test_language_counts_need_little_memory():
    rng = random.Random(5)
    texts = pa.RecordBatch.from_pydict({"text": [prose(rng, lang, 5000) for lang in ("en", "de") * 100], "lang": ["en", "de"] * 100})
    tracemalloc.start()
    try:
        assert {row["lang"] for part in language_id._count_grams([texts]) for row in part.slice(0, 1).to_pylist()} == {"en", "de"}
        assert tracemalloc.get_traced_memory()[1] < 80_000_000
    finally:
        tracemalloc.stop()
