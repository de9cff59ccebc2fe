"""Toxicity scores: character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sondeo.llm.sampling import bounded_sample, in_fold, share_of
from sondeo.sources.tables import read_table

BITS = 20
BLOCK = 1 << 20  # characters hashed at a time, which bounds the memory of a long text


def ngram_hashes(text: str | None, orders: tuple[int, ...], wanted: np.ndarray | None = None) -> np.ndarray:
    """Distinct hashes, ``BITS`` wide, of the lower-cased text's character n-grams.

    The text is framed by spaces.  ``wanted`` keeps only the hashes it marks.
    """
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for start in range(0, len(points), BLOCK):
        block = points[start:start + BLOCK + max(orders) - 1].astype(np.uint64)
        rolled = block
        for order in range(1, max(orders) + 1):
            if order > 1:
                rolled = rolled[:-1] * np.uint64(0x100000001B3) + block[order - 1:]
            if order in orders:
                hashes = (rolled * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int32)
                found.append(np.unique(hashes if wanted is None else hashes[wanted[hashes]]))
    return np.unique(np.concatenate(found))


@dataclass
class ToxicityModel:
    """Weight of each n-gram hash; the log-count ratio is part of the weight."""

    weights: np.ndarray
    bias: float
    orders: tuple[int, ...]

    def __post_init__(self):
        self.wanted = self.weights != 0

    def score(self, text: str | None) -> float:
        margin = self.bias + self.weights[ngram_hashes(text, self.orders, self.wanted)].sum(dtype=np.float64)
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def fit(texts: list[str | None], labels: list[int], share: float, orders: tuple[int, ...] = (3, 4, 5),
        features: int = 4096, steps: int = 400, penalty: float = 1e-4) -> ToxicityModel:
    """Logistic regression on n-gram presence, scaled by naive Bayes log-count ratios.

    ``features`` n-grams with the clearest ratios are used; ``share`` is the
    share of label 1 in the whole labelled table, which sets the bias when the
    sample is balanced otherwise.  With one label only, scores are that share.
    """
    y = np.array(labels, np.float64)
    if not 0 < y.sum() < len(y):
        p = np.clip(y.mean() if len(y) else share, 1e-3, 1 - 1e-3)
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(p / (1 - p))), orders)
    rows = [ngram_hashes(t, orders) for t in texts]
    counts = np.zeros((2, 1 << BITS))
    for hashes, label in zip(rows, labels):
        counts[int(label), hashes] += 1
    rates = (counts + 0.5) / (np.array([[len(y) - y.sum()], [y.sum()]]) + 1)
    ratio = np.log(rates[1] / rates[0])
    pooled = counts.sum(0) / len(y)
    clear = (rates[1] - rates[0]) ** 2 / (pooled * (1 - pooled) + 1 / len(y))
    chosen = np.sort(np.argpartition(-clear, features)[:features])
    x = np.zeros((len(rows), features), np.float32)
    for at, hashes in enumerate(rows):
        x[at, np.searchsorted(chosen, hashes[np.isin(hashes, chosen, assume_unique=True)])] = 1
    x *= ratio[chosen].astype(np.float32)
    weights, bias = _logistic(x, y, steps, penalty)
    bias += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean())) if 0 < share < 1 else 0
    table = np.zeros(1 << BITS, np.float32)
    table[chosen] = weights * ratio[chosen]
    return ToxicityModel(table, float(bias), orders)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int, penalty: float) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on the mean log loss with an L2 penalty."""
    rate = 4 / (np.linalg.norm(x @ _top_direction(x)) ** 2 / len(y) + 1 + 4 * penalty)
    w = v = np.zeros(x.shape[1])
    b = c = 0.0
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ v.astype(np.float32) + c, -50, 50))) - y
        w_next, b_next = v - rate * ((error.astype(np.float32) @ x) / len(y) + penalty * v), c - rate * error.mean()
        push = step / (step + 3)
        v, c = w_next + push * (w_next - w), b_next + push * (b_next - b)
        w, b = w_next, b_next
    return w, b


def _top_direction(x: np.ndarray) -> np.ndarray:
    direction = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        direction = x.T @ (x @ direction)
        direction /= np.linalg.norm(direction) + 1e-30
    return direction


def train(labelled: DataFrame, per_label: int = 2000, **options) -> ToxicityModel:
    """Fit on a sample of ``labelled(doc_id, text, label)`` of about ``per_label`` rows a label."""
    sample = bounded_sample(labelled, "label", per_label).select("text", "label").toArrow()
    return fit(sample["text"].to_pylist(), sample["label"].to_pylist(), share_of(labelled, "label"), **options)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Column of scores from 0 to 1; null and empty texts score by the bias."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return scored(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~in_fold(F.col("doc_id"), 5, 0))
    model = train(docs.select("doc_id", "text").join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id"))
    return (docs.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
