"""Approximate nearest neighbours by balanced, overlapping posting lists."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from sondeo.sources.tables import materialize, read_table


@dataclass
class CentroidGraph:
    """Centroids with links to their neighbours, searched from a few entry points.

    ``reach`` is the greatest vector length.  One more coordinate lifts every
    vector to that length, so that the largest inner product with a query
    belongs to the smallest distance.
    """

    centroids: np.ndarray
    links: np.ndarray
    reach: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.reach ** 2 - (vectors.astype(np.float64) ** 2).sum(1)))
        return np.column_stack([vectors, rest]).astype(np.float32)

    def aimed(self, queries: np.ndarray) -> np.ndarray:
        length = np.linalg.norm(queries.astype(np.float64), axis=1, keepdims=True)
        return np.column_stack([queries * (self.reach / length), np.zeros(len(queries))]).astype(np.float32)

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search for all points at once: ``width`` centroids each, nearest first, and their distances."""
        count, width = len(self.centroids), min(width, len(self.centroids))
        rows = np.arange(len(points))[:, None]
        found = np.tile(np.linspace(0, count - 1, min(count, max(width, int(count ** 0.5)))).astype(np.int64), (len(points), 1))
        seen = np.zeros((len(points), count + 1), bool)  # the last column takes what a row does not need
        seen[rows, found] = True
        opened = np.zeros_like(seen)
        distance = self._distances(points, found)
        while True:
            order = np.argsort(distance, axis=1, kind="stable")[:, :width]
            found, distance = np.take_along_axis(found, order, 1), np.take_along_axis(distance, order, 1)
            fresh = ~opened[rows, found] & np.isfinite(distance)
            if not fresh.any():
                return found, np.sqrt(np.maximum(distance, 0))
            best = np.argsort(~fresh, axis=1, kind="stable")[:, :4]
            using = np.take_along_axis(fresh, best, 1)
            nodes = np.take_along_axis(found, best, 1)
            opened[rows, np.where(using, nodes, count)] = True
            near = self.links[nodes].reshape(len(points), -1)
            new = ~seen[rows, near] & np.repeat(using, self.links.shape[1], axis=1)
            seen[rows, np.where(new, near, count)] = True
            reached = _once(near, np.where(new, self._distances(points, near), np.inf))
            found, distance = np.column_stack([found, near]), np.column_stack([distance, reached])

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        near = self.centroids[nodes]
        return (points ** 2).sum(1)[:, None] + (near ** 2).sum(2) - 2 * np.einsum("pd,pnd->pn", points, near)


def _once(nodes: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Distances with infinity for every repetition of a node in its row."""
    order = np.lexsort((distance, nodes), axis=1)
    ordered = np.take_along_axis(nodes, order, 1)
    again = np.zeros(nodes.shape, bool)
    np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
    return np.where(again, np.inf, distance)


def _nearest_list(points: np.ndarray, centroids: np.ndarray, burden: np.ndarray) -> tuple[np.ndarray, float]:
    """The nearest centroid of each point, and the standard deviation of all distances, a thousand points at a time."""
    lengths, near, total, squares = (centroids ** 2).sum(1), [], 0.0, 0.0
    for start in range(0, len(points), 1000):
        distance = lengths - 2 * points[start:start + 1000] @ centroids.T
        near.append(np.argmin(distance + burden, axis=1))
        total += distance.sum(dtype=np.float64)
        squares += (distance.astype(np.float64) ** 2).sum()
    count = len(points) * len(centroids)
    return np.concatenate(near), float(np.sqrt(max(0.0, squares / count - (total / count) ** 2)))


def fit_graph(sample: np.ndarray, reach: float, lists: int, rounds: int = 10, degree: int = 16) -> CentroidGraph:
    """Balanced k-means over a sample: a list that is fuller than the mean gets a longer distance."""
    graph = CentroidGraph(np.zeros((0, 0), np.float32), np.zeros((0, 0), np.int64), reach)
    points, random = graph.lifted(sample), np.random.default_rng(11)
    centroids = points[random.choice(len(points), min(lists, len(points)), replace=False)]
    burden = np.zeros(len(centroids))
    for _ in range(rounds):
        near, spread = _nearest_list(points, centroids, burden)
        sizes = np.bincount(near, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(1, sizes)[:, None], centroids).astype(np.float32)
        burden += 0.02 * spread * (sizes / max(1, sizes.mean()) - 1)
    apart = (centroids ** 2).sum(1) - 2 * centroids @ centroids.T
    near = np.argsort(apart, axis=1)[:, 1:degree + 1]
    far = random.integers(0, len(centroids), (len(centroids), 2))
    graph.centroids, graph.links = centroids, np.column_stack([near, far])
    return graph


def usable(vector: Column) -> Column:
    """Whether a vector has a length: no null, no null or non-finite component, not all zero."""
    size = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return F.coalesce((size > 0) & ~F.isnan(size) & (size < float("inf")), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def posting_lists(vector: Column, graph: CentroidGraph, copies: int = 4, border: float = 1.15) -> Column:
    """Lists that hold a vector: its nearest centroid's, and up to ``copies - 1``
    others whose centroids are at most ``border`` times as far."""
    return _near_lists(vector, graph, graph.lifted, 8 * copies, border, copies)


def probed_lists(query: Column, graph: CentroidGraph, probes: int, ratio: float) -> Column:
    """Lists worth reading for a query: centroids within ``ratio`` times the
    nearest one's distance, and the nearest eight in any case, as a query can
    lie on a centroid."""
    return _near_lists(query, graph, graph.aimed, probes, ratio, probes, 8)


def _near_lists(vector: Column, graph: CentroidGraph, placed: Callable, width: int, ratio: float, most: int,
                least: int = 1) -> Column:
    @F.arrow_udf("array<int>")
    def near(vectors: pa.Array) -> pa.Array:
        result = []
        for start in range(0, len(vectors), 1024):
            found, distance = graph.nearest(placed(_matrix(vectors[start:start + 1024])), width)
            near_enough = distance <= ratio * distance[:, :1]
            near_enough[:, :least] = True
            result += [f[n][:most] for f, n in zip(found, near_enough)]
        return pa.array(result, pa.list_(pa.int32()))

    return near(vector)


def _blocks(rows: DataFrame, name: str, size: int = 512) -> DataFrame:
    """The rows of each list in blocks of about ``size``, so that a full list is many blocks."""
    sizes = rows.groupBy("list").agg(F.ceil(F.count("*") / size).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    return (rows.join(sizes, "list").groupBy("list", part.alias("part"))
            .agg(F.collect_list(F.struct("id", "vector", "ids")).alias(name)).drop("part"))


FOUND = pa.struct([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _best_of_block(asked: pa.StructArray, held: pa.StructArray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of the ``k`` best ids in ``held`` for each query."""
    q, x = (_matrix(a.field("vector")).astype(np.float64) for a in (asked, held))
    scores = q @ x.T
    last = len(x) - min(k, len(x))
    least = np.partition(scores, last, axis=1)[:, last]
    slack = 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()  # equal scores can differ by rounding
    query, at = np.nonzero(scores >= (least - slack)[:, None])  # with all that tie with the last
    exact = np.concatenate([(x[at[i:i + 4096]] * q[query[i:i + 4096]]).sum(1) for i in range(0, len(at), 4096)])
    ids = held.field("ids")
    copies = ids.value_lengths().to_numpy()
    each = copies[at]
    place = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    found = ids.flatten().to_numpy()[np.repeat((np.cumsum(copies) - copies)[at], each) + place]
    query, exact = np.repeat(query, each), np.repeat(exact, each)
    order = np.lexsort((found, -exact, query))
    order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
    return asked.field("id").to_numpy()[query[order]], found[order], exact[order]


def _best(k: int):
    """Function of a block of queries and a block of points: the ``k`` best ids for each query.

    The answers of a batch stay in flat arrays, as it can hold hundreds of full blocks.
    """
    @F.arrow_udf("array<struct<query:long,vec_id:long,score:double>>")
    def best(queries: pa.Array, points: pa.Array) -> pa.Array:
        found = [_best_of_block(asked.values, held.values, k) for asked, held in zip(queries, points)]
        ends = np.cumsum([0, *(len(scores) for _, _, scores in found)]).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], fields=list(FOUND))
        return pa.ListArray.from_arrays(pa.array(ends), rows)

    return best


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, list_size: int = 128, sample_rows: int = 20_000,
                       max_lists: int = 4096, probes: int = 96, ratio: float = 1.3) -> DataFrame:
    """The ``k`` largest inner products of each query among all other ``vectors(vec_id, embedding)``.

    Equal vectors are indexed once with their ``k + 1`` smallest ids, the most
    any query can need.  Centroids are fitted on about ``sample_rows`` vectors;
    every vector is indexed.  Rows without vec_id and vectors that are not
    :func:`usable` take no part, nor do vectors of another size than most;
    repeated rows count once.  Ties go to the smaller vec_id.

    Returns ``query_id, rank, vec_id, score``.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), is_query.alias("asked"))
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == F.lit(size))
    ranked = rows.select("vec_id", "vector").distinct().withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id")))
    points = materialize(ranked.where(F.col("n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                         .select(F.col("ids")[0].alias("id"), "vector", "ids"))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    count, reach = points.agg(F.count("*"), F.sqrt(F.max(length))).first()
    if not count:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    chosen = points.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, 1_000_000 * sample_rows // count)) if count > sample_rows else points
    sample = _matrix(chosen.select("vector").toArrow()["vector"].combine_chunks())
    graph = fit_graph(sample, reach, int(min(max_lists, -(-count // list_size))))

    lists = points.select("id", "vector", "ids", F.explode(posting_lists(F.col("vector"), graph)).alias("list"))
    own = rows.where("asked").select("vec_id", "vector").distinct()
    queries = materialize(own.groupBy("vector").agg(F.min("vec_id").alias("id")))
    asked = queries.select("id", "vector", F.array().cast("array<long>").alias("ids"),
                           F.explode(probed_lists(F.col("vector"), graph, probes, ratio)).alias("list"))
    met = _blocks(materialize(asked), "queries").join(_blocks(materialize(lists), "points"), "list")
    # a vector met in several lists has one place, so each task keeps only its best before the shuffle
    place = F.dense_rank().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    found = (met.select(F.inline(_best(k + 1)(F.col("queries"), F.col("points")))).withColumn("n", place)
             .where(F.col("n") <= k + 1).distinct().groupBy("query")
             .agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found")))
    answered = own.join(queries, "vector").select("vec_id", F.col("id").alias("query")).join(found, "query")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("vec_id")), 1, k)
    return answered.select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("place", "one")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", "one.score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
