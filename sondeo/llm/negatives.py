"""Hard negatives of labelled vectors, searched exactly in an inverted multi-index."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from sondeo.sources.tables import materialize, read_table

EXACT = float(1 << 52)  # inner products of vectors shorter than its root are exact in double precision
SLACK = 1e-9  # share of a bound that rounding may cost
MOST_CODES = 256  # codes of each half, so that the cells of an index stay within its square


@dataclass
class MultiIndex:
    """Two codebooks, one for each half of a vector; a pair of codes is a cell.

    ``radii`` are the greatest distances of a half from its code, ``sizes``
    the rows of each cell.
    """

    codes: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray

    def visit(self, vector: np.ndarray):
        """Cells with rows and the most that any of their rows can score, best first.

        Both halves' codes are sorted by the most that a half can add; a heap
        walks their sums in falling order.
        """
        most, order = [], []
        for half, codes, radii in zip(halves(vector), self.codes, self.radii):
            reach = codes @ half + np.linalg.norm(half) * radii
            order.append(np.argsort(-reach, kind="stable"))
            most.append(reach[order[-1]])
        slack = SLACK * (1 + np.abs(most[0]).max() + np.abs(most[1]).max())
        heap, width = [(-most[0][0] - most[1][0], 0, 0)], len(most[1])
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = int(order[0][i]) * width + int(order[1][j])
            if self.sizes[cell]:
                yield cell, slack - bound
            if j + 1 < width:
                heapq.heappush(heap, (-most[0][i] - most[1][j + 1], i, j + 1))
            if not j and i + 1 < len(most[0]):
                heapq.heappush(heap, (-most[0][i + 1] - most[1][0], i + 1, 0))


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[-1] // 2
    return vectors[..., :middle], vectors[..., middle:]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """k-means from random points; a code that loses all its points stays where it is."""
    codes = points[np.random.default_rng(5).choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        near = np.argmin((codes ** 2).sum(1) - 2 * points @ codes.T, axis=1)
        for code in range(len(codes)):
            if (near == code).any():
                codes[code] = points[near == code].mean(0)
    return codes


def _nearest_codes(vector: Column, codes: tuple[np.ndarray, np.ndarray]) -> Column:
    """For both halves of a vector, the nearest code and the distance from it."""
    @F.arrow_udf("struct<one:int,far_one:double,other:int,far_other:double>")
    def near(vectors: pa.Array) -> pa.Array:
        found = []
        for half, book in zip(halves(_matrix(vectors)), codes):
            nearest = np.argmin((book ** 2).sum(1) - 2 * half @ book.T, axis=1)
            found += [pa.array(nearest.astype(np.int32)), pa.array(np.linalg.norm(half - book[nearest], axis=1))]
        return pa.StructArray.from_arrays(found, ["one", "far_one", "other", "far_other"])

    return near(vector)


def build_index(rows: DataFrame, cell_rows: int, sample_rows: int) -> tuple[MultiIndex, DataFrame]:
    """An index of ``rows(id, label, vector)``, fitted on about ``sample_rows`` of them, and all rows with their ``cell``."""
    count = rows.count()
    chosen = rows if count <= sample_rows else rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, 1_000_000 * sample_rows // count))
    sample = _matrix(chosen.select("vector").toArrow()["vector"].combine_chunks())
    size = int(np.clip((count / cell_rows) ** 0.5, 1, MOST_CODES))
    codes = tuple(_codebook(half.copy(), size) for half in halves(sample))
    width = len(codes[1])
    placed = materialize(rows.withColumn("near", _nearest_codes(F.col("vector"), codes)).select(
        "id", "label", "vector", "near", (F.col("near.one") * width + F.col("near.other")).alias("cell")))
    sizes, radii = np.zeros(len(codes[0]) * width, np.int64), [np.zeros(len(c)) for c in codes]
    for cell, held, one, other in placed.groupBy("cell").agg(F.count("*"), F.max("near.far_one"), F.max("near.far_other")).collect():
        sizes[cell] = held
        for radius, code, far in zip(radii, divmod(cell, width), (one, other)):
            radius[code] = max(radius[code], far)
    return MultiIndex(codes, tuple(radii), sizes), placed.drop("near")


def _cells(asked: DataFrame, index: MultiIndex, first_rows: int, later: bool) -> DataFrame:
    """``asked`` with a row for each ``cell`` to read.

    At first these are the best cells up to ``first_rows`` rows; later all
    others that can hold something better than the lowest floor of a window.
    """
    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array, floors: pa.Array) -> pa.Array:
        result = []
        for vector, floor in zip(_matrix(vectors), floors.to_pylist()):
            seen, chosen = 0, []
            for cell, most in index.visit(vector):
                if later and most < floor or not later and seen >= first_rows:
                    break
                if (seen >= first_rows) == later:
                    chosen.append(cell)
                seen += int(index.sizes[cell])
            result.append(chosen)
        return pa.array(result, pa.list_(pa.int32()))

    floor = F.array_min(F.transform("windows", lambda w: w["floor"]))
    return asked.withColumn("cell", F.explode(cells(F.col("vector"), floor.cast("double"))))


def _blocks(rows: DataFrame, name: str, size: int, *columns: str) -> DataFrame:
    """The rows of each cell in blocks of about ``size``."""
    parts = rows.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("parts"))
    return (rows.join(parts, "cell").groupBy("cell", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
            .agg(F.collect_list(F.struct(*columns)).alias(name)).drop("part"))


def _best(k: int, same: bool):
    """Function of a block of anchors and a block of rows: the ``k`` best rows for each window of each anchor."""
    @F.arrow_udf("struct<anchor:array<long>,window:array<int>,id:array<long>,score:array<long>>")
    def best(anchors: pa.Array, rows: pa.Array) -> pa.Array:
        result = []
        for asked, held in zip(anchors, rows):
            asked, held = asked.values, held.values
            ids, labels = (held.field(n).to_numpy() for n in ("id", "label"))
            scores = _matrix(asked.field("vector")) @ _matrix(held.field("vector")).T
            found = {"anchor": [], "window": [], "id": [], "score": []}
            for anchor, label, row, windows in zip(asked.field("id").to_pylist(), asked.field("label").to_pylist(), scores,
                                                   asked.field("windows").to_pylist()):
                fit = ((labels == label) == same) & (ids != anchor)
                for number, window in enumerate(windows):
                    at = np.flatnonzero(fit & (row >= window["floor"]) & (row <= window["high"]))
                    at = at[np.lexsort((ids[at], -row[at]))[:k]]
                    found["anchor"] += [anchor] * len(at)
                    found["window"] += [number] * len(at)
                    found["id"] += ids[at].tolist()
                    found["score"] += row[at].astype(np.int64).tolist()
            result.append(found)
        lists = {"anchor": pa.int64(), "window": pa.int32(), "id": pa.int64(), "score": pa.int64()}
        return pa.array(result, pa.struct([(n, pa.list_(t)) for n, t in lists.items()]))

    return best


def search(asked: DataFrame, placed: DataFrame, index: MultiIndex, k: int, same: bool, first_rows: int = 4096) -> DataFrame:
    """The first ``k`` rows of each window of each of ``asked(id, label, vector, windows)``, highest scores first.

    Rows have the asked row's label or, if not ``same``, another.  A window
    takes scores from ``floor`` to ``high``.  The best cells give every
    window a first list; its last score is the new floor of a full one, and
    only cells that can reach a floor are read after that.

    Returns ``anchor, window, rank, id, score``.
    """
    points = _blocks(placed, "rows", 512, "id", "label", "vector")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")

    def read(asked: DataFrame, later: bool) -> DataFrame:
        blocks = _blocks(materialize(_cells(asked, index, first_rows, later)), "anchors", 256, "id", "label", "vector", "windows")
        found = blocks.join(points, "cell").select(_best(k, same)(F.col("anchors"), F.col("rows")).alias("f"))
        return found.select(F.inline(F.arrays_zip("f.anchor", "f.window", "f.id", "f.score"))).toDF("anchor", "window", "id", "score")

    def first(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    early = materialize(first(read(asked, False)))
    full = early.where(F.col("rank") == k).groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("reached"))
    raised = F.transform("windows", lambda w, n: F.struct(F.coalesce(F.col("reached")[n], w["floor"]).alias("floor"), w["high"].alias("high")))
    late = read(asked.join(full, "id", "left").withColumn("windows", raised).drop("reached"), True)
    return first(early.drop("rank").union(late)).select("anchor", "window", "rank", "id", "score")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   cell_rows: int = 800, sample_rows: int = 20_000) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``rows(vec_id, label, vector)`` hold whole numbers as doubles; a score is
    the inner product with the anchor, and equal scores go to the smaller
    vec_id.  An anchor's positives are its ``positives`` best rows of the same
    label; for each of them the first ``negatives`` rows of other labels are
    returned whose score is within ``window`` percent of the positive's.

    The index is fitted on about ``sample_rows`` rows and holds all of them;
    the search is exact.  Rows with a null, with another number of components
    than most, or so long that scores would not be exact take no part.  Of rows
    with one vec_id the smallest label and vector counts.  An anchor without
    positives, and a positive without negatives in its window, has no rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    size = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    whole = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (size < EXACT)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector", is_anchor.alias("asked"))
    usual = whole.agg(F.mode(F.size("vector"), True)).first()[0]
    one = whole.where(F.size("vector") == F.lit(usual)).groupBy(F.col("vec_id").alias("id")).agg(F.min(F.struct("label", "vector", "asked")).alias("r"))
    one = materialize(one.select("id", "r.*"))
    if one.isEmpty():
        return one.select(F.col("id").alias("anchor_id"), F.col("id").alias("positive_id"), F.lit(0).alias("rank"), F.col("id").alias("negative_id"),
                          F.col("id").alias("positive_score"), F.col("id").alias("negative_score"))
    index, placed = build_index(one.drop("asked"), cell_rows, sample_rows)

    anchors = one.where("asked").drop("asked")
    anywhere = F.array(F.struct(F.lit(-(1 << 53)).alias("floor"), F.lit(1 << 53).alias("high")))
    near = materialize(search(anchors.withColumn("windows", anywhere), placed, index, positives, same=True))
    low, high = window
    bounds = F.struct(F.expr(f"({low} * score + 99) div 100").alias("floor"), F.expr(f"({high} * score) div 100").alias("high"))
    near = near.where("score >= 0").withColumn("bounds", bounds)  # below 0 the window is empty
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "bounds"))),
                                                                        lambda x: x["bounds"]).alias("windows"))
    found = search(anchors.join(windows, "id"), placed, index, negatives, same=False)
    return (found.join(near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                       ["anchor", "window"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh embedding changes its label, so that labels vary among near
    vectors; components are rounded down to 1/256.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return hard_negatives(rows.where(finite).select("vec_id", label.alias("label"), scaled.alias("vector")), F.col("vec_id") % 100 == 0)
