"""Nearest neighbours against brute force."""

from __future__ import annotations

import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sondeo.llm.neighbours import _best, nearest_neighbours


def test_recall_and_exact_scores(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]  # one vector many times
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0] * 3), (None, [1.0] * 16), (9004, [None] + [1.0] * 15),
           rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    exact, hits = vectors.astype(np.float64), 0
    for query, near in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        hits += len(set(best.tolist()) & {v for v, _ in near})
        assert len(near) == 10 and all(abs(scores[v] - s) < 1e-9 for v, s in near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.95 * 10 * len(found)
    assert [v for v, _ in found[100]] == list(range(101, 111))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 1, 0.5), (0, 2, 2, 0.0)]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_ties_go_to_the_smaller_id(spark):
    vectors = [[float(k in ones) for k in range(12)] for ones in combinations(range(12), 3)]
    ids = np.random.default_rng(2).permutation(len(vectors)) + 1
    table = spark.createDataFrame([(0, [1.0] * 12), *zip(ids.tolist(), vectors)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") == 0, k=10).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(k, 3.0) for k in range(1, 11)]


def test_a_batch_of_full_blocks_needs_little_memory(spark):
    random = np.random.default_rng(4)
    rows = [{"id": i, "vector": v, "ids": [i]} for i, v in enumerate(random.normal(size=(512, 8)).tolist())]
    blocks = pa.array([rows] * 60, pa.list_(pa.struct([("id", pa.int64()), ("vector", pa.list_(pa.float32())), ("ids", pa.list_(pa.int64()))])))
    tracemalloc.start()
    found = _best(21).func(blocks, blocks)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(f) for f in found] == [512 * 21] * 60
    assert peak < 100e6
