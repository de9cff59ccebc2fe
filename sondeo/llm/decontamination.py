"""Benchmark passages in documents, found by spaced-seed hashing.

Everything runs as DataFrame expressions: documents are read once, and only
positions whose masked hash occurs in the benchmark leave their task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sondeo.sources.tables import read_table

# Masks over neighbouring words: 1 is hashed, 0 is ignored.  The first hits
# around a changed word with three right ones on both sides, the second where
# every third word is changed.  The last is only for items that the first does not fit.
SEEDS = ("1110111", "11011011", "11111")
REACH = 24  # words compared on each side of a hit; longer passages are put together from their hits
WHOLE = 10  # items of fewer words must be copied unchanged
SKETCH = 1 << 17  # 64-bit words of the sketch of the benchmark's hashes: always 1 MB
CHANGED = -2  # what a changed word costs, in right ones


def _codes(text: Column) -> Column:
    """A 32-bit code for each lower-cased run of letters and digits."""
    runs = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(runs, lambda w: F.hash(w))


def _masked_hash(number: int) -> Column:
    """Hash of the words that a seed lays open at ``at``; null where it does not fit."""
    seed = SEEDS[number]
    words = [F.get("codes", F.col("at") + k) for k, open_ in enumerate(seed) if open_ == "1"]
    return F.when(F.col("at") + len(seed) <= F.size("codes"), F.xxhash64(F.lit(number), *words))


def _positions(texts: DataFrame, key: str) -> DataFrame:
    """Every position of every text at which the shortest seed fits; ``version`` tells apart texts of the same key."""
    last = F.size("codes") - min(map(len, SEEDS))
    return (texts.select(F.col(key), F.xxhash64("text").alias("version"), _codes(F.col("text")).alias("codes"))
            .select(key, "version", "codes", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at")))


def _around(positions: DataFrame, key: str, hashes: list[Column]) -> DataFrame:
    """``hashes`` of each position with the words after it and, backwards, before it."""
    before = F.least("at", F.lit(REACH))
    return positions.select(
        F.col(key), "version", "at", F.size("codes").alias("size"),
        F.slice("codes", F.col("at") + 1, F.lit(REACH + max(map(len, SEEDS)))).alias("after"),
        F.reverse(F.slice("codes", F.col("at") - before + 1, before)).alias("before"),
        F.explode(F.array(*hashes)).alias("hash"),
    ).where("hash IS NOT NULL")


def _sketch_bits(hash_: Column) -> list[tuple[Column, Column]]:
    """The two places of a hash in the sketch: word and bit."""
    part = lambda shift, size: F.shiftrightunsigned(hash_, shift).bitwiseAND(F.lit(size - 1)).cast("int")
    return [(part(0, SKETCH), part(17, 64)), (part(23, SKETCH), part(40, 64))]


def _sketch(hashes: DataFrame) -> DataFrame:
    """One row with a bit array in which both places of every hash are set."""
    places = F.array(*[F.struct(w.alias("word"), b.alias("bit")) for w, b in _sketch_bits(F.col("hash"))])
    filled = hashes.select(F.inline(places)).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    dense = (hashes.sparkSession.range(SKETCH).select(F.col("id").cast("int").alias("word")).join(filled, "word", "left")
             .agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("all")))
    return dense.select(F.col("all.bits").alias("sketch"))


def _extended(same: Column) -> Column:
    """Best total over the first of some aligned words, and how many words reach it."""
    start = F.struct(*[F.lit(0).alias(n) for n in ("seen", "total", "score", "words")])

    def step(state: Column, right: Column) -> Column:
        seen, total = state["seen"] + 1, state["total"] + F.when(right, 1).otherwise(CHANGED)
        better = total > state["score"]
        return F.struct(seen.alias("seen"), total.alias("total"), F.when(better, total).otherwise(state["score"]).alias("score"),
                        F.when(better, seen).otherwise(state["words"]).alias("words"))

    return F.aggregate(same, start, step)


def _aligned(docs: DataFrame, benchmark: DataFrame, seeds: list[int]) -> DataFrame:
    """Common masked hashes of both tables, and which words around them are the same."""
    hashes = list(map(_masked_hash, seeds))
    items = _around(_positions(benchmark, "item_id"), "item_id", hashes)
    sketch = _sketch(items.select("hash")).scalar()

    def known(hash_: Column) -> Column:
        (word, bit), (word2, bit2) = _sketch_bits(hash_)
        return (F.getbit(F.get(sketch, word), bit) == 1) & (F.getbit(F.get(sketch, word2), bit2) == 1)

    promising = reduce(Column.__or__, map(known, hashes))
    hits = _around(_positions(docs, "doc_id").where(promising), "doc_id", hashes).where(known(F.col("hash")))
    same = lambda side: F.zip_with(f"d.{side}", f"i.{side}", lambda a, b: F.coalesce(a == b, F.lit(False))).alias(side)
    return hits.alias("d").join(items.alias("i"), "hash").select(
        "doc_id", "item_id", F.col("d.version").alias("doc_version"), F.col("i.version").alias("item_version"),
        F.col("d.at"), (F.col("d.at") - F.col("i.at")).alias("shift"), F.col("i.size"), same("after"), same("before"))


def _passages(found: DataFrame, place: list[str]) -> DataFrame:
    """One row for each run of overlapping spans ``first_word, end_word, changed`` at one ``place``."""
    # Spans at one place are at most as many as the item has words.
    spans = found.groupBy(*place, "first_word", "end_word").agg(F.first("changed").alias("changed"))
    order = Window.partitionBy(*place).orderBy("first_word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.when(F.col("first_word") > reached, 1).otherwise(0))
    runs = opened.withColumn("run", F.sum("opens").over(order)).groupBy(*place, "run").agg(
        F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
        F.size(F.array_distinct(F.flatten(F.collect_set("changed")))).alias("changed"))
    return runs.withColumn("score", F.col("end_word") - F.col("first_word") + (CHANGED - 1) * F.col("changed"))


def leaks(docs: DataFrame, benchmark: DataFrame, min_score: int = 10) -> DataFrame:
    """Passages of ``benchmark(item_id, text)`` inside ``docs(doc_id, text)``.

    Around each common masked hash, the aligned words of both texts are
    compared outwards: a right word counts 1, a changed one -2.  A passage is
    found if its best total reaches ``min_score``, or if it holds the whole
    item with at most one changed word in five (none in items of fewer than
    ``WHOLE`` words).  Items with fewer words than the shortest seed match
    nothing, as do null and empty texts.  Other columns are ignored, repeated
    rows count once, and a null doc_id or item_id is an id like any other.

    Returns one row for each copied passage, however long, and each place where
    it stands: ``doc_id, item_id, score, first_word, end_word``, the place in
    the document in words.
    """
    words = F.size(_codes(F.col("text")))
    short = benchmark.where(words.between(len(SEEDS[2]), len(SEEDS[0]) - 1))
    any_short = short.agg(F.count("*") > 0).scalar()
    # Searched apart: with all three hashes, the loop over the words would be too large for the JVM to compile.
    hits = _aligned(docs, benchmark, [0, 1]).unionByName(_aligned(docs.where(any_short), short, [2]))
    scored = hits.withColumns({"ahead": _extended(F.col("after")), "behind": _extended(F.col("before"))})
    right = F.size(F.filter("after", lambda w: w)) + F.size(F.filter("before", lambda w: w))
    spared = F.when(F.col("size") < WHOLE, 0).otherwise(F.floor(F.col("size") / 5))
    kept = scored.where((F.col("ahead.score") + F.col("behind.score") >= min_score) | (right >= F.col("size") - spared))
    changed = F.concat(
        F.transform(F.slice("after", F.lit(1), F.col("ahead.words")), lambda w, k: F.when(~w, F.col("at") + k)),
        F.transform(F.slice("before", F.lit(1), F.col("behind.words")), lambda w, k: F.when(~w, F.col("at") - 1 - k)))
    place = ["doc_id", "item_id", "doc_version", "item_version", "shift"]
    found = kept.select(*place, (F.col("at") - F.col("behind.words")).alias("first_word"), (F.col("at") + F.col("ahead.words")).alias("end_word"),
                        F.array_compact(changed).alias("changed"))
    return _passages(found, place).select("doc_id", "item_id", "score", "first_word", "end_word").distinct()


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
