"""Trends per calendar period, automatic granularity, trend reports and
period-change drivers.

Data-dependent choices (the granularity from the time span, the last two
periods) are computed as one- or two-row frames and joined by broadcast, so
each answer stays one lazy plan without a round trip to the driver.  Only
the per-period sums (a few hundred rows at most) are ever ordered or
windowed without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import auto_granularity, period_label, whole_days
from ..functions.numbers import clean_double, pct, round_half_even
from ..functions.text import group_label
from ..sources.tables import materialize
from .ordering import position


def _valid_rows(df: DataFrame, date_col: str, metric: str) -> DataFrame:
    return df.select(F.col(date_col).alias("_d"), clean_double(F.col(metric)).alias("_m")).where(
        F.col("_d").isNotNull() & F.col("_m").isNotNull()
    )


def trend(df: DataFrame, date_col: str, metric: str, granularity: str = "M", out_metric: str | None = None) -> DataFrame:
    """Sum ``metric`` per period label; rows with a null date or a null/NaN
    metric are dropped; only observed periods, oldest first."""
    out_metric = out_metric or metric
    return (
        _valid_rows(df, date_col, metric)
        .groupBy(period_label(F.col("_d"), granularity).alias("periodo"))
        .agg(F.sum("_m").alias(out_metric))
        .orderBy("periodo")
    )


def granularity_frame(df: DataFrame, date_col: str, metric: str) -> DataFrame:
    """One row holding the automatic granularity (D/M/Q from the span in whole
    days of the rows with a date and a metric); no row when none remains."""
    span = _valid_rows(df, date_col, metric).agg(F.min("_d").alias("_a"), F.max("_d").alias("_b"), F.count("_d").alias("_n"))
    return span.where(F.col("_n") > 0).select(auto_granularity(whole_days(F.col("_a"), F.col("_b"))).alias("granularity"))


def trend_auto(df: DataFrame, date_col: str, metric: str, out_metric: str | None = None) -> DataFrame:
    """Trend at the automatic granularity, the granularity on every row."""
    out_metric = out_metric or metric
    g = granularity_frame(df, date_col, metric)
    rows = _valid_rows(df, date_col, metric).crossJoin(F.broadcast(g))
    return (
        rows.groupBy("granularity", period_label(F.col("_d"), F.col("granularity")).alias("periodo"))
        .agg(F.sum("_m").alias(out_metric))
        .orderBy("periodo")
    )


def _change(a: Column, b: Column) -> Column:
    """100*(b-a)/a rounded to 2 decimals, 0 when a is 0."""
    return F.when(a == 0, F.lit(0.0)).otherwise(round_half_even(F.lit(100.0) * (b - a) / a, 2))


def trend_report(periods: DataFrame, metric: str) -> DataFrame:
    """First vs last change, last vs previous change, peak and low period and
    the number of periods of a (small) per-period trend; no row when empty."""
    w = Window.orderBy("periodo")
    p = periods.select("periodo", metric, F.row_number().over(w).alias("_i"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    agg = p.agg(
        F.min_by("periodo", "_i").alias("first_period"), F.max_by("periodo", "_i").alias("last_period"),
        F.min_by(metric, "_i").alias("_first"), F.max_by(metric, "_i").alias("_last"),
        F.max(F.when(F.col("_i") == F.col("_n") - 1, F.col("periodo"))).alias("previous_period"),
        F.max(F.when(F.col("_i") == F.col("_n") - 1, F.col(metric))).alias("_prev"),
        F.max_by("periodo", F.struct(F.col(metric), -F.col("_i"))).alias("peak_period"),
        F.min_by("periodo", F.struct(F.col(metric), F.col("_i"))).alias("low_period"),
        F.count(F.lit(1)).cast("int").alias("periods"),
    )
    return agg.where(F.col("periods") > 0).select(
        "first_period", "last_period", _change(F.col("_first"), F.col("_last")).alias("change_pct"), "previous_period",
        F.when(F.col("_prev").isNotNull(), _change(F.col("_prev"), F.col("_last"))).alias("last_change_pct"),
        "peak_period", "low_period", "periods",
    )


def last_two_periods(periods: DataFrame, metric: str) -> DataFrame:
    """One row with the previous and latest period labels and their sums;
    no row when fewer than two periods exist."""
    last = periods.orderBy(F.col("periodo").desc()).limit(2)
    return last.agg(
        F.min("periodo").alias("previous_period"), F.max("periodo").alias("latest_period"),
        F.min_by(metric, "periodo").alias("previous_total"), F.max_by(metric, "periodo").alias("latest_total"),
        F.count(F.lit(1)).alias("_k"),
    ).where(F.col("_k") == 2).drop("_k")


def quarter_bounds(label: str) -> tuple[str, str]:
    """First day of a 'YYYYQn' quarter and first day of the next one."""
    year, q = int(label[:4]), int(label[5])
    start = f"{year}-{3 * (q - 1) + 1:02d}-01"
    end = f"{year + (q == 4)}-{(3 * q) % 12 + 1:02d}-01"
    return start, end


def period_drivers(df: DataFrame, date_col: str, metric: str, dim: str, pair: DataFrame, granularity: Column | str,
                   date_range: tuple[str, str] | None = None) -> DataFrame:
    """Per label of ``dim``: metric sum in the previous and the latest period
    of ``pair`` (one row: previous_period, latest_period; plus a
    ``granularity`` column when ``granularity`` is a column name), the change
    and its percentage (null when the previous sum is 0), ordered by |change|.

    Only rows of the two periods reach the aggregation; labels keep null as
    'Sin dato' so the changes add up to the total change.
    """
    if date_range is not None:
        # known periods: a plain range on the date column reaches the scan
        # (parquet row-group skipping) before any label is computed
        df = df.where((F.col(date_col) >= F.lit(date_range[0]).cast("timestamp_ntz"))
                      & (F.col(date_col) < F.lit(date_range[1]).cast("timestamp_ntz")))
    rows = df.select(F.col(date_col).alias("_d"), clean_double(F.col(metric)).alias("_m"), group_label(F.col(dim)).alias(dim))
    rows = rows.where(F.col("_d").isNotNull()).crossJoin(F.broadcast(pair))
    gran = F.col(granularity) if isinstance(granularity, str) and granularity in pair.columns else granularity
    label = period_label(F.col("_d"), gran)
    rows = rows.withColumn("_p", label).where((F.col("_p") == F.col("previous_period")) | (F.col("_p") == F.col("latest_period")))
    grouped = rows.groupBy(dim).agg(
        F.coalesce(F.sum(F.when(F.col("_p") == F.col("previous_period"), F.col("_m"))), F.lit(0.0)).alias("anterior"),
        F.coalesce(F.sum(F.when(F.col("_p") == F.col("latest_period"), F.col("_m"))), F.lit(0.0)).alias("actual"),
    ).withColumn("variacion", F.col("actual") - F.col("anterior"))
    grouped = grouped.withColumn(
        "variacion_pct", F.when(F.col("anterior") != 0, round_half_even(F.lit(100.0) * F.col("variacion") / F.col("anterior"), 2))
    )
    # the label set grows with the dimension's cardinality, so positions come
    # from ranges of the whole order rather than one unpartitioned window
    order = [F.abs(F.col("variacion")).desc(), F.col(dim)]
    ranked = position(materialize(grouped), order)
    return ranked.select(F.col("posicion").cast("int").alias("posicion"), dim, "anterior", "actual", "variacion", "variacion_pct")


def change_pct(prev: Column, latest: Column) -> Column:
    return _change(prev, latest)


__all__ = ["trend", "trend_auto", "granularity_frame", "trend_report", "last_two_periods", "period_drivers", "change_pct", "pct"]
