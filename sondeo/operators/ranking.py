"""Group sums with shares, rankings, pies, bars and frequency tables.

All of them start from one hash aggregation per label (partial aggregation
on the map side, so a hot label costs one row per partition in the shuffle).
The share's denominator is a one-row aggregate joined by broadcast: a
single row has a proven size bound, and no unpartitioned window ever runs
over the grouped rows.  Top-N cuts use ``orderBy().limit()``, which Spark
plans as TakeOrderedAndProject (per-partition top-N, then a merge of N rows
per partition); positions are numbered after the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import clean_double, pct, round_half_even
from ..functions.text import group_label


def group_sum_share(df: DataFrame, dim: str, metric: str, *, out_dim: str | None = None,
                    out_metric: str | None = None, share_col: str = "participacion_pct") -> DataFrame:
    """Sum ``metric`` per label of ``dim`` with each label's share of the total.

    Label: null gives 'Sin dato', text has white-space runs collapsed and is
    clipped to 80 characters.  NaN and null metric values are ignored; a label
    without any value is dropped.  The share is 100*sum/total (total over the
    kept labels), rounded half-to-even to 2 decimals, 0 when the total is 0.
    """
    out_dim = out_dim or dim
    out_metric = out_metric or metric
    grouped = (
        df.select(group_label(F.col(dim)).alias(out_dim), clean_double(F.col(metric)).alias("_v"))
        .groupBy(out_dim)
        .agg(F.sum("_v").alias(out_metric))
        .where(F.col(out_metric).isNotNull())
    )
    # The kept groups hold every valid value, so the total is a plain
    # one-row sum over the rows: one more scan of one column, no second
    # shuffle of the groups.
    total = df.select(clean_double(F.col(metric)).alias("_v")).agg(F.sum("_v").alias("_total"))
    return (
        grouped.crossJoin(F.broadcast(total))
        .select(out_dim, out_metric, pct(F.col(out_metric), F.col("_total")).alias(share_col))
    )


def add_position(df: DataFrame, order: list[Column], name: str = "posicion") -> DataFrame:
    """Number the (already small, already cut) rows 1.. in ``order``."""
    return df.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)


def rank_groups(grouped: DataFrame, dim: str, metric: str, n: int | None, ascending: bool = False) -> DataFrame:
    """Order grouped rows by ``metric`` (ties by label, binary order), keep the
    first ``n`` (all when None) and add ``posicion`` 1.."""
    order = [F.col(metric).asc() if ascending else F.col(metric).desc(), F.col(dim).asc()]
    cut = grouped.orderBy(*order)
    if n is not None:
        cut = cut.limit(n)
    return add_position(cut, order)


def ranking(df: DataFrame, dim: str, metric: str, n: int = 10, ascending: bool = False) -> DataFrame:
    """Top (or bottom) ``n`` labels of ``dim`` by summed ``metric`` with shares.

    ``n`` is clamped to 1..25 as a ranking answer allows.
    """
    n = max(1, min(int(n), 25))
    return rank_groups(group_sum_share(df, dim, metric), dim, metric, n, ascending)


def ranking_headline(ranked: DataFrame, grouped: DataFrame, dim: str, metric: str,
                     share_col: str = "participacion_pct") -> DataFrame:
    """Headline of a ranking: subtotal of the returned rows and its share of
    all kept groups, the leader with its share, and the gap between the
    first two (null with a single group)."""
    total = grouped.agg(F.sum(metric).alias("_total"))
    head = ranked.agg(
        F.sum(metric).alias("top_n_total"),
        F.max(F.when(F.col("posicion") == 1, F.col(dim))).alias("leader"),
        F.max(F.when(F.col("posicion") == 1, F.col(share_col))).alias("leader_share"),
        (F.max(F.when(F.col("posicion") == 1, F.col(metric))) - F.max(F.when(F.col("posicion") == 2, F.col(metric)))).alias("gap_1_2"),
    )
    return head.crossJoin(F.broadcast(total)).select(
        "top_n_total", pct(F.col("top_n_total"), F.col("_total")).alias("top_n_share"), "leader", "leader_share", "gap_1_2"
    )


def concentration(df: DataFrame, dim: str, metric: str, n: int = 12, leaders: int = 5) -> DataFrame:
    """Segmentation answer: the first ``n`` labels by summed metric, each row
    carrying the sum of the first ``leaders`` groups and the leader's share."""
    ranked = rank_groups(group_sum_share(df, dim, metric), dim, metric, n)
    stats = ranked.agg(
        F.sum(F.when(F.col("posicion") <= leaders, F.col(metric))).alias(f"top{leaders}_{metric}"),
        F.max(F.when(F.col("posicion") == 1, F.col("participacion_pct"))).alias("leader_share"),
    )
    return ranked.crossJoin(F.broadcast(stats)).orderBy("posicion")


def pie_slices(df: DataFrame, dim: str, metric: str, n: int = 8) -> DataFrame:
    """Pie answer: first ``n`` labels by summed metric, slices <= 0 dropped,
    shares re-normalised over the remaining slices, plus the running total."""
    top = group_sum_share(df, dim, metric).orderBy(F.col(metric).desc(), F.col(dim)).limit(n).where(F.col(metric) > 0)
    w = Window.orderBy(F.col(metric).desc(), F.col(dim))
    shares = top.select(dim, metric, (F.lit(100.0) * F.col(metric) / F.sum(metric).over(Window.partitionBy())).alias("_s"))
    shares = shares.select(dim, metric, round_half_even(F.col("_s"), 2).alias("slice_pct"))
    return shares.select(
        F.row_number().over(w).alias("posicion"), dim, metric, "slice_pct",
        F.sum("slice_pct").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_pct"),
    )


def bar_points(df: DataFrame, dim: str, metric: str, n: int = 24) -> DataFrame:
    """Bar chart points: first ``n`` labels by summed metric; a non-finite
    value is drawn as 0."""
    ranked = rank_groups(group_sum_share(df, dim, metric), dim, metric, n)
    v = F.col(metric)
    return ranked.select(
        "posicion", F.col(dim).alias("label"),
        F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v).alias("value"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct non-null value (exact comparison) with the share of
    all rows, nulls included in the denominator."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_n"))
    return (
        counts.where(F.col(col).isNotNull()).crossJoin(F.broadcast(total))
        .select(col, "rows", pct(F.col("rows"), F.col("_n")).alias("share"))
    )
