"""Personal data: fixed patterns, and terms that give protected entities away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and
checks.  Each such value is a protected entity.  Words that stand beside it
again and again, and hardly anywhere else, reveal it even where the value
itself is missing: if a word's mutual information with an entity reaches most
of the entity's own information, the word is treated as personal data too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbar.llm.common import cut_lineage, small_side

#: Possessive forms of the patterns: the same matches without backtracking, so
#: long runs of digits or letters take linear time and no stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this can't match; it spares most texts the pattern.
HINTS = {"email": "%@%.%", "ip": "%.%.%.%", "card": "%", "phone": "%+%"}
KINDS = [*PATTERNS, "term"]
TERM = r"[\p{L}\p{N}]++"

#: Words on either side of an entity, looked for within so many characters.
BESIDE, BESIDE_CHARS = 5, 80
#: Different surroundings in which a word must stand beside an entity.
LEAST_SEEN = 3
#: Share of an entity's information that a word may reveal.
DISCLOSED = 0.8


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                         .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    small = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    return (F.when(kind == "ip", value.rlike(rf"^{small}(?:\.{small}){{3}}$"))
            .when(kind == "card", F.length(digits).between(13, 19) & _luhn(F.substring(digits, 1, 19)))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _matches(texts: DataFrame, patterns: dict[str, str], hints: dict[str, str]) -> DataFrame:
    """All matches with their places: ``key``, ``kind``, ``value``, ``start``, ``end``, ``before``, ``after``.

    The pieces between the matches give the places: a match starts behind all
    earlier pieces and matches.
    """
    found = []
    for kind, pattern in patterns.items():
        values = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        rows = texts.filter(F.col("text").like(hints[kind]) & F.col("text").rlike(pattern)) \
            .select("key", values.alias("values"), F.split("text", pattern, -1).alias("pieces"))
        zipped = F.transform("values", lambda v, i: F.struct(
            v.alias("value"), F.length(F.col("pieces")[i]).alias("gap"), F.right(F.col("pieces")[i], F.lit(BESIDE_CHARS)).alias("before"),
            F.left(F.col("pieces")[i + 1], F.lit(BESIDE_CHARS)).alias("after")))
        found.append(rows.select("key", F.lit(kind).alias("kind"), F.posexplode(zipped).alias("i", "m")).select("key", "kind", "i", "m.*"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    so_far = Window.partitionBy("key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    # Copies of a row have the same key; their matches count once.
    return (every.dropDuplicates(["key", "kind", "i"]).withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
            .withColumn("start", F.col("end") - F.length("value")).select("key", "kind", "value", "start", "end", "before", "after"))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) >= 3)


def revealing_terms(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """Words whose mutual information with an entity reaches ``DISCLOSED`` of the entity's own.

    Surroundings that repeat exactly count once, so copies of a text prove
    nothing.  A word's frequency is counted over all distinct texts.
    """
    before = F.when(F.length("before") < BESIDE_CHARS, F.col("before")).otherwise(F.regexp_replace("before", rf"^{TERM}", ""))
    after = F.when(F.length("after") < BESIDE_CHARS, F.col("after")).otherwise(F.regexp_replace("after", rf"{TERM}$", ""))
    left, right = _words(before), _words(after)
    near = F.concat(F.slice(left, F.greatest(F.size(left) - (BESIDE - 1), F.lit(1)), BESIDE), F.slice(right, 1, BESIDE))
    beside = entities.select("key", F.lower("value").alias("entity"), near.alias("near"))
    around = beside.select("entity", "near").distinct()
    seen = around.groupBy("entity").agg(F.count("*").alias("n_entity"))
    n = F.lit(float(max(texts.select("key.text_hash").distinct().count(), 2)))

    def reveals(n_term: Column) -> Column:
        shared = F.log(F.col("n_both") * n / (F.col("n_entity") * F.greatest(n_term, "n_both")))
        return shared >= DISCLOSED * F.log(n / F.least("n_entity", n - 1))

    # At least so many texts hold the word.  That already rules out common words,
    # so only the few others are counted over all texts.
    at_least = beside.select("key.text_hash", F.explode("near").alias("term")).distinct().groupBy("term").agg(F.count("*").alias("n_near"))
    pairs = cut_lineage(around.select("entity", F.explode(F.array_distinct("near")).alias("term")).groupBy("entity", "term")
                        .agg(F.count("*").alias("n_both")).filter(F.col("n_both") >= LEAST_SEEN)
                        .join(seen, "entity").join(at_least, "term").filter(reveals(F.col("n_near"))))
    terms = cut_lineage(pairs.select("term").distinct())
    n_term = (texts.select("key.text_hash", F.explode(F.array_distinct(_words(F.col("text")))).alias("term")).join(small_side(terms), "term")
              .distinct().groupBy("term").agg(F.count("*").alias("n_term")))
    return pairs.join(n_term, "term").filter(reveals(F.col("n_term"))).select("term").distinct()


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per input row: ``id_col``, ``text_hash`` and ``spans``, an
    array of ``kind``, ``start``, ``end`` (characters, end exclusive), ordered
    by kind (``email``, ``ip``, ``card``, ``phone``, then ``term`` for revealing
    words) and start; empty if there are none, and for null and empty texts.
    Matches of one kind never overlap; those of two kinds may.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    texts = docs.select(docs[id_col].alias("id"), text.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    keyed = texts.select(F.struct("id", "text_hash").alias("key"), "text").filter("text <> ''")
    base = cut_lineage(_matches(keyed, PATTERNS, HINTS).filter(_valid(F.col("kind"), F.col("value"))))
    terms = cut_lineage(revealing_terms(keyed, base))
    holders = keyed.select("key", F.explode(_words(F.col("text"))).alias("term")).join(small_side(terms), "term", "left_semi").select("key").distinct()
    holders = cut_lineage(holders)
    words = _matches(keyed.join(small_side(holders), "key", "left_semi"), {"term": TERM}, {"term": "%"}) \
        .withColumn("term", F.lower("value")).join(small_side(terms), "term", "left_semi")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("order")
    spans = base.select("key", "kind", "start", "end").unionByName(words.select("key", "kind", "start", "end")) \
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct(order, "start", "end", "kind"))).alias("spans"))
    spans = spans.select(F.col("key.id").alias("of"), F.col("key.text_hash").alias("of_hash"),
                         F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return (texts.select("id", "text_hash").join(spans, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left")
            .select(F.col("id").alias(id_col), "text_hash", F.coalesce("spans", none).alias("spans")))


def sanitize_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data in the text by its kind, as ``<email>``; all columns and rows stay.

    Overlapping spans become one, named for the first.  Null texts stay null.
    """
    found = personal_spans(docs, id_col, text_col).filter("size(spans) > 0").dropDuplicates([id_col, "text_hash"]) \
        .select(F.struct(F.col(id_col).alias("id"), "text_hash").alias("key"), F.explode("spans").alias("s")).select("key", "s.*")
    earlier = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    # Each part goes from the end of what is covered so far to the end of its span.
    parts = (found.withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0))).filter(F.col("end") > F.col("from"))
             .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("from", "start", "end", "kind"))).alias("parts"), F.max("end").alias("last"))
             .select(F.col("key.id").alias("__of"), F.col("key.text_hash").alias("__hash"), "parts", F.col("last").alias("__last"))
             .withColumnRenamed("parts", "__parts"))
    text = docs[text_col].cast("string")
    cut = F.transform("__parts", lambda p: F.concat(
        F.when(p["start"] >= p["from"], F.concat(F.substring(text, (p["from"] + 1).cast("int"), (p["start"] - p["from"]).cast("int")),
                                                 F.lit("<"), p["kind"], F.lit(">"))).otherwise("")))
    clean = F.when(F.col("__parts").isNull(), text).otherwise(
        F.concat(F.array_join(cut, ""), F.substring(text, (F.col("__last") + 1).cast("int"), F.length(text))))
    return (docs.join(parts, docs[id_col].eqNullSafe(F.col("__of")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("__hash")), "left")
            .select(*[clean.alias(c) if c == text_col else docs[c] for c in docs.columns]))
