"""Documents ranked by the words they share with search texts, over tries of frequency-ordered terms."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from sondeo.sources.tables import materialize, read_table

# ASCII letters and digits, lower-cased, and all bytes of other characters; the rest parts terms.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
LEAF = 16  # documents that are scored one by one
POSTINGS = 1_000_000  # terms of the documents that share a trie


def _terms(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


def term_vector(text: Column, vocabulary: dict[bytes, int]) -> Column:
    """``size``, the number of terms of a text, and ``terms`` and ``times``, those of the vocabulary and how often they occur."""
    @F.arrow_udf("struct<size:long,terms:array<int>,times:array<int>>")
    def vectors(texts: pa.Array) -> pa.Array:
        sizes, ends, terms, times = [], [0], [], []
        for one in texts.cast(pa.binary()):
            words = _terms(one.as_py())
            found = Counter(filter(vocabulary.__contains__, words))
            sizes.append(len(words))
            terms += map(vocabulary.get, found)
            times += found.values()
            ends.append(len(terms))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["size", "terms", "times"])

    return vectors(text)


def gain(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term is worth before its weight: more for each occurrence, less in a long document."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


def _greatest(terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term once, with its greatest count."""
    order = np.argsort(terms, kind="stable")
    terms, times = terms[order], times[order]
    at = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
    return terms[at], np.maximum.reduceat(times, at)


class TermTrie:
    """Documents as paths of their terms, the most frequent first.

    Documents lie in the order of their paths, so a node is a range of them:
    those whose paths begin alike.  A node knows the greatest count of each
    term and the smallest length below it, which bounds every score there.
    Nodes are stored in depth-first order, each with the number of the first
    node that is not below it.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, times: np.ndarray):
        begins = np.append(0, ends[:-1])
        within = np.lexsort((terms, np.repeat(np.arange(len(ids)), ends - begins)))
        terms, times = terms[within], times[within]
        written = terms.astype(">u4").tobytes()
        paths = [written[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__))
        sizes = (ends - begins)[order]
        self.begins = np.append(0, np.cumsum(sizes))
        moved = np.arange(len(terms)) + np.repeat(begins[order] - self.begins[:-1], sizes)
        self.ids, self.lengths, self.terms, self.times = ids[order], lengths[order], terms[moved], times[moved]
        self.gains = gain(self.times, np.repeat(self.lengths, sizes)).astype(np.float64)
        self._grow()

    def _grow(self) -> None:
        first, last, leaf, todo = [], [], [], [(0, len(self.ids))]
        while todo:
            a, b = todo.pop()
            parts = self._branches(a, b) if b - a > LEAF else []
            first.append(a), last.append(b), leaf.append(not parts)
            todo += reversed(parts)
        self.first, self.last, self.leaf = first, last, leaf
        self.after = np.searchsorted(first, last).tolist()
        self.bounds: list = [None] * len(first)
        counts: list = [None] * len(first)
        for node in reversed(range(len(first))):
            if leaf[node]:
                below = slice(self.begins[first[node]], self.begins[last[node]])
                most = _greatest(self.terms[below], self.times[below])
            else:
                child, parts = node + 1, []
                while child < self.after[node]:
                    parts.append(counts[child])
                    counts[child], child = None, self.after[child]
                most = _greatest(*map(np.concatenate, zip(*parts)))
            counts[node] = most
            self.bounds[node] = most[0], gain(most[1], self.lengths[first[node]:last[node]].min()).astype(np.float64)

    def _branches(self, a: int, b: int) -> list[tuple[int, int]]:
        """Ranges whose paths go on alike where those of a range part; small neighbours stay together."""
        one, other = (self.terms[self.begins[d]:self.begins[d + 1]] for d in (a, b - 1))
        size = min(len(one), len(other))
        parting = np.flatnonzero(one[:size] != other[:size])
        depth = parting[0] if len(parting) else size  # all between the first and the last share what these share
        if depth == len(one) == len(other):
            return []
        at = self.begins[a:b] + depth
        following = np.where(at < self.begins[a + 1:b + 1], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
        cuts = [a, *(a + 1 + np.flatnonzero(following[1:] != following[:-1])).tolist(), b]
        parts = [cuts[:2]]
        for begin, end in zip(cuts[1:], cuts[2:]):
            if end - parts[-1][0] <= LEAF:
                parts[-1][1] = end
            else:
                parts.append([begin, end])
        return [tuple(p) for p in parts]

    def search(self, weights: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        """Put better documents into ``scores`` and ``found``, each item's best so far.

        ``weights`` has a row for each term and a column for each item.  Depth
        first, an item leaves a node out when nothing below can reach its list.
        """
        node, above = 0, [(len(self.ids), np.arange(len(scores)))]
        while node < len(self.first):
            a, b = self.first[node], self.last[node]
            while above[-1][0] <= a:
                above.pop()
            items = above[-1][1]
            terms, gains = self.bounds[node]
            hope = gains @ weights[terms][:, items]
            items = items[(hope > 0) & (hope >= scores[items, -1])]
            if not len(items):
                node = self.after[node]
                continue
            if self.leaf[node]:
                below = slice(self.begins[a], self.begins[b])
                each = weights[self.terms[below]][:, items] * self.gains[below, None]
                reached = np.add.reduceat(each, self.begins[a:b] - self.begins[a]).T
                all_scores = np.hstack([scores[items], reached])
                all_found = np.hstack([found[items], np.broadcast_to(self.ids[a:b], reached.shape)])
                best = np.lexsort((all_found, -all_scores), axis=1)[:, :scores.shape[1]]
                scores[items], found[items] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_found, best, 1)
            else:
                above.append((b, items))
            node += 1


def _tries(batches: Iterator[pa.RecordBatch], order: np.ndarray, length_of) -> Iterator[TermTrie]:
    """Tries of some ``POSTINGS`` terms each; ``order`` has the place of every term by frequency."""
    kept, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 1024):
            part = batch.slice(start, 1024)
            kept.append(part)
            size += len(part["terms"].flatten())
            if size >= POSTINGS:
                yield _trie(kept, order, length_of)
                kept, size = [], 0
    if kept:
        yield _trie(kept, order, length_of)


def _trie(parts: list[pa.RecordBatch], order: np.ndarray, length_of) -> TermTrie:
    table = pa.Table.from_batches(parts).combine_chunks()
    column = lambda name: table[name].combine_chunks()
    terms, times = (column(n).flatten().to_numpy().astype(np.int64) for n in ("terms", "times"))
    ends = np.cumsum(column("terms").value_lengths().to_numpy())
    return TermTrie(column("doc_id").to_numpy(), length_of(column("size").to_numpy()), ends, order[terms], times)


def _ranked_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    words = [set(_terms(item.text.encode())) for item in items]
    vocabulary = {word: place for place, word in enumerate(sorted(set().union(*words)))}
    vectors = materialize(docs.select(F.col("doc_id").cast("long"), term_vector(F.col("text"), vocabulary).alias("v"))
                          .select("doc_id", "v.*").where("size > 0"))
    count, total = vectors.agg(F.count("*"), F.sum("size")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, docs_with_it in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term at most
        holding[term] = docs_with_it
    order = np.empty(len(vocabulary), np.int64)
    order[np.argsort(-holding, kind="stable")] = np.arange(len(vocabulary))
    weight = [math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holding.tolist()]
    asked = [[(order[vocabulary[w]], weight[vocabulary[w]]) for w in item] for item in words]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, found = np.zeros((len(asked), k)), np.full((len(asked), k), np.iinfo(np.int64).max)
        for trie in _tries(batches, order, lambda size: 10 + 90 * size * count // total):
            for start in range(0, len(asked), 256):
                some = slice(start, start + 256)
                weights = np.zeros((len(order), len(asked[some])))
                for column, terms in enumerate(asked[some]):
                    for term, value in terms:
                        weights[term, column] = value
                trie.search(weights, scores[some], found[some])
        item, place = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(found[item, place]), pa.array(scores[item, place].astype(np.int64))],
                                         ["item", "doc_id", "score"])

    in_tasks = vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(best, "item long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return in_tasks.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.get(F.lit([item.item_id for item in items]), F.col("item").cast("int")).alias("item_id"), "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """The ``k`` documents of ``docs(doc_id, text)`` that share most with each of ``items(item_id, text)``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII;
    only A-Z are lower-cased.  A term counts by its weight, which falls with
    the number of documents that hold it, and by how often a document holds
    it for its length.  Scores are whole numbers, exact up to 2^53; equal
    scores go to the smaller doc_id.

    Texts are read once for each ``block`` of items and leave only the terms
    of these items.  Every task puts its documents into tries and searches
    them for all items.  Items of several rows are one text; items and
    documents without terms match nothing.  Documents without doc_id count in
    the statistics but are not returned; repeated rows are documents of their
    own.  Other columns are ignored.

    Returns ``item_id, rank, doc_id, score``.
    """
    texts = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    found = [_ranked_block(docs, some, k) for some in batched(texts.toLocalIterator(), block)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    return whole


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
