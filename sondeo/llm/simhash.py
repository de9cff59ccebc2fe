"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from sondeo.llm.components import connected_components
from sondeo.sources.tables import materialize, read_table

BLOCK = 100_000  # shingles hashed at a time, which bounds the memory of a long text
CROWD = 500  # members from which a bucket is linked through shared neighbours, not by pairs


def simhash(text: str | None, width: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    Words are runs without ASCII white space, A-Z in lower case; features are
    the XXH64 hashes of all ``width``-word shingles, repeats included.  A text
    shorter than a shingle is one feature; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(min(width, len(words))))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    ones, count = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, BLOCK), np.uint64)):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        count += len(block)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """Column of :func:`simhash` values."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), width) for t in texts], pa.int64())

    return hashed(text)


def _patterns(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions that two fingerprints within ``max_bits`` share exactly, for one pattern at least.

    Pigeonring principle: around the ring of 8 bytes some start exists from
    which every chain of n bytes differs in at most n * max_bits / 8 bits.  For
    3 bits the first two bytes must be equal and the next three differ in one
    bit at most, so two of those three are equal as well.
    """
    budget = [n * max_bits // 8 for n in range(9)]
    equal = sum(b == 0 for b in budget[1:])
    near = sum(b == 1 for b in budget[1:])
    rests = [tuple(k for k in range(equal, equal + near) if k != gap) for gap in range(equal, equal + near)] if near else [()]
    return [tuple((start + k) % 8 for k in (*range(equal), *rest)) for start in range(8) for rest in rests]


def _mask(positions: tuple[int, ...]) -> int:
    return int(np.array(sum(255 << 8 * k for k in positions), np.uint64).view(np.int64))


def _within_budget(differing: Column, max_bits: int) -> Column:
    """Whether some chain around the ring keeps to its budget at every length."""
    bits = [F.bit_count(F.shiftrightunsigned(differing, 8 * k).bitwiseAND(F.lit(255))) for k in range(8)]

    def chain(start: int) -> Column:
        kept, total = F.lit(True), F.lit(0)
        for n in range(1, 9):
            total = total + bits[(start + n - 1) % 8]
            kept = kept & (total <= n * max_bits // 8)
        return kept

    found = chain(0)
    for start in range(1, 8):
        found = found | chain(start)
    return found


def links(prints: DataFrame, max_bits: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``prints(fingerprint, node)`` within ``max_bits`` (1 to 3).

    Fingerprints meet in buckets of equal bytes (see :func:`_patterns`); pairs
    of a bucket pass the chain budgets, then the full Hamming check.  A bucket
    of over ``crowd`` members is never paired up: its members link to a shared
    neighbour instead, in proportion to their number.  Every link is within
    ``max_bits``, and fingerprints within it are always connected.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    patterns = _patterns(max_bits)
    keys = F.array(*[F.struct(F.lit(k).alias("pattern"), F.col("fingerprint").bitwiseAND(F.lit(_mask(p))).alias("shared"))
                     for k, p in enumerate(patterns)])
    bucket = Window.partitionBy("pattern", "shared")
    met = materialize(prints.select("fingerprint", "node", F.inline(keys))
                      .withColumn("members", F.count("*").over(bucket)).where("members > 1"))
    a, b = met.where(F.col("members") <= crowd).alias("a"), met.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    pairs = (a.join(b, (F.col("a.pattern") == F.col("b.pattern")) & (F.col("a.shared") == F.col("b.shared"))
                    & (F.col("a.node") < F.col("b.node")))
             .where(_within_budget(differing, max_bits)).where(F.bit_count(differing) <= max_bits)
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    return pairs.union(_crowded_links(met.where(F.col("members") > crowd), patterns, max_bits)).distinct()


def _crowded_links(crowded: DataFrame, patterns: list[tuple[int, ...]], max_bits: int) -> DataFrame:
    """Links inside crowded buckets through values between the fingerprints.

    Two fingerprints within 3 bits have a value one flip from the first and two
    from the second.  Around each value, all members within two flips link to
    the smallest within one flip: at most 3 bits apart, and no pairs are made.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = []
    for pattern, positions in enumerate(patterns):
        free = [1 << k for k in range(64) if k // 8 not in positions]
        masks = [(0, 0)] + [(1, x) for x in free]
        masks += [(2, x | y) for k, x in enumerate(free) for y in free[:k]] if far == 2 else []
        flips += [(pattern, n, int(np.array(x, np.uint64).view(np.int64))) for n, x in masks]
    flips = crowded.sparkSession.createDataFrame(flips, "pattern int, flips int, mask long")
    value = Window.partitionBy("value")
    return (crowded.join(F.broadcast(flips), "pattern")  # a fixed table of at most 24 x 529 rows
            .select("node", "flips", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value")).distinct()
            .withColumn("centre", F.min(F.when(F.col("flips") <= near, F.col("node"))).over(value))
            .where("centre <> node").select(F.col("centre").alias("a"), F.col("node").alias("b")))


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3, crowd: int = CROWD) -> DataFrame:
    """Fingerprint every document and name the group of near copies it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Equal
    fingerprints are one node of the search, however many documents share them.
    Null and empty texts have fingerprint 0 and are linked like any other;
    repeated rows stay repeated; rows without doc_id count as copies but never
    name a group, so their component is null if nothing else is in it.

    Returns ``doc_id, fingerprint (long), component_id``, the last being the
    smallest doc_id reachable over fingerprints at most ``max_bits`` apart.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fingerprint")))
    nodes = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(links(nodes, max_bits, crowd))
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), width=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
