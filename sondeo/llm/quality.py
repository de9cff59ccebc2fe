"""Text quality by a factorisation machine over words, structure and metadata."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sondeo.llm.sampling import bounded_sample, in_fold, share_of
from sondeo.sources.tables import read_table

WORD_SLOTS = 1 << 15
STEPS = 12  # steps of each structure statistic
STATISTICS = 9
SLOTS = WORD_SLOTS + (STATISTICS + 1) * STEPS
BLOCK = 500_000  # words hashed at a time
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))


def _step(value: float) -> int:
    return int(min(STEPS - 1, max(0, value)))


def features(text: str | None, metadata: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text: hashed distinct words, structure statistics, one metadata number.

    Words share a total weight of one, so that a long text counts as much as a
    short one; every statistic is one step of its own with value one.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = raw.split(b"\n")
    distinct = set(words)
    hashed = np.unique(np.concatenate([np.fromiter(map(crc32, islice(it, BLOCK)), np.int64) for it in [iter(distinct)]
                                       for _ in range(0, len(distinct) + 1, BLOCK)]) % WORD_SLOTS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) if raw else np.zeros(256, np.int64)
    size, count = max(1, len(raw)), max(1, len(words))
    letters = max(1, counts[_LETTER].sum())
    repeats = sum(map(bytes.__eq__, words, islice(words, 1, None)))
    steps = (
        np.log2(size) - 3,
        STEPS * len(distinct) / count,
        STEPS * repeats / count,
        2 * STEPS * counts[_UPPER].sum() / letters,
        4 * STEPS * counts[~(_LETTER | _DIGIT | _SPACE)].sum() / size,
        4 * STEPS * counts[_DIGIT].sum() / size,
        len(raw) / count - 1,
        STEPS * len(set(lines)) / len(lines),
        np.log2(size / len(lines)),
    )
    told = 0 if metadata is None or not metadata >= 0 else 1 + np.log2(1 + metadata) / 2
    slots = WORD_SLOTS + STEPS * np.arange(STATISTICS + 1) + [_step(s) for s in (*steps, told)]
    return (np.concatenate([hashed, slots]),
            np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(1, len(hashed)))), np.ones(len(slots))]))


@dataclass
class FactorisationMachine:
    """Bias, a weight for each slot and a low-rank factor for each slot."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    examples: int = 0  # labelled texts it was learned from

    def margins(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Margins of rows that begin at ``starts``, and their factor sums.

        All pairwise interactions come in linear time from the identity
        sum_{i<j} <v_i, v_j> x_i x_j = ((sum v_i x_i)^2 - sum (v_i x_i)^2) / 2.
        """
        scaled = self.factors[slots] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled * scaled, starts)
        linear = np.add.reduceat(self.weights[slots] * values, starts)
        return self.bias + linear + (sums * sums - squares).sum(1) / 2, sums

    def score(self, text: str | None, metadata: float | None) -> float:
        margin = self.margins(*features(text, metadata), np.zeros(1, np.int64))[0][0]
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], share: float, rank: int = 8,
        epochs: int = 12, rate: float = 0.05, penalty: float = 1e-4, batch: int = 64) -> FactorisationMachine:
    """Train by AdaGrad on the log loss; ``share`` is label 1's share in the whole labelled table."""
    random = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(SLOTS), random.normal(0, 0.02, (SLOTS, rank)), len(rows))
    y = np.array(labels, np.float64)
    if not 0 < y.sum() < len(y):
        p = np.clip(y.mean() if len(y) else share, 1e-3, 1 - 1e-3)
        return FactorisationMachine(float(np.log(p / (1 - p))), np.zeros(SLOTS), np.zeros((SLOTS, rank)), len(rows))
    weight_sums, factor_sums = np.full(SLOTS, 1e-2), np.full((SLOTS, rank), 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(order), batch):
            part = order[start:start + batch]
            slots = np.concatenate([rows[k][0] for k in part])
            values = np.concatenate([rows[k][1] for k in part])
            sizes = np.array([len(rows[k][0]) for k in part])
            margins, sums = model.margins(slots, values, np.cumsum(sizes) - sizes)
            error = (1 / (1 + np.exp(-np.clip(margins, -50, 50))) - y[part]) / len(part)
            model.bias -= rate * error.sum()
            pull = np.repeat(error, sizes) * values
            used, at = np.unique(slots, return_inverse=True)
            grad = np.bincount(at, pull, len(used)) + penalty * model.weights[used]
            weight_sums[used] += grad * grad
            model.weights[used] -= rate * grad / np.sqrt(weight_sums[used])
            own = model.factors[slots]
            steps = pull[:, None] * (np.repeat(sums, sizes, axis=0) - own * values[:, None])
            grads = np.stack([np.bincount(at, steps[:, k], len(used)) for k in range(rank)], 1) + penalty * model.factors[used]
            factor_sums[used] += grads * grads
            model.factors[used] -= rate * grads / np.sqrt(factor_sums[used])
    if 0 < share < 1:
        model.bias += float(np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean())))
    return model


def train(labelled: DataFrame, per_label: int = 2500, **options) -> FactorisationMachine:
    """Fit on a sample of ``labelled(doc_id, text, metadata, label)`` of about ``per_label`` rows a label."""
    sample = bounded_sample(labelled, "label", per_label).select("text", "metadata", "label").toArrow()
    rows = [features(t.as_py(), m.as_py()) for t, m in zip(sample["text"], sample["metadata"])]
    return fit(rows, sample["label"].to_pylist(), share_of(labelled, "label"), **options)


def quality(text: Column, metadata: Column, model: FactorisationMachine) -> Column:
    """Column of scores from 0 to 1; null counts as an empty text or missing metadata."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py(), n.as_py()) for t, n in zip(texts, numbers)], pa.float64())

    return scored(text, metadata.cast("double"))


def learned(spark: SparkSession, docs: DataFrame, tables_dir: str) -> FactorisationMachine:
    """The quality model of a folder's labels, without the fold held out."""
    labels = read_table(spark, tables_dir, "labels").where(~in_fold(F.col("doc_id"), 4, 2))
    return train(docs.select("doc_id", "text", F.col("n_chars").cast("double").alias("metadata"))
                 .join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = learned(spark, docs, tables_dir)
    return (docs.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"),
                        quality(F.col("text"), F.col("n_chars"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
