"""Bounded samples of labelled documents and held-out shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

DRAWS = 1 << 62  # fine enough for a few rows out of any number


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text leaves the remainder ``fold``; false for null."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by a hash of ``key``, or of ``text``, if there is one, where that is null.

    Only the labels are counted and only chosen rows move on, so the sample
    stays as small however many labelled rows there are.  Rows with a null
    label are never chosen.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    spare = "text" if "text" in rows.columns else key
    draw = F.shiftrightunsigned(F.when(F.col(key).isNull(), F.xxhash64(spare)).otherwise(F.xxhash64(key)), 2)
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < min(DRAWS, per_label * DRAWS // count)))
    return rows.where(chosen)


def share_of(rows: DataFrame, label: str) -> float:
    """Share of label 1 among non-null labels; one half without labels."""
    share = rows.agg(F.avg(label)).first()[0]
    return 0.5 if share is None else share
