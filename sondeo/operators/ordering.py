"""Positions in a global order without pulling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize


def position(df: DataFrame, order: list[Column], name: str = "posicion") -> DataFrame:
    """Add every row's position 1.. in ``order``.

    Rows are dealt out by ranges of the whole order, so rows that tie on its
    first part spread over as many tasks as any others.  They are written
    once with their range; then each range is numbered on its own, and starts
    after the rows of the ranges before it.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    starts = ranged.groupBy("_range").agg(F.count("*").alias("_rows")).select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn(name, inside).join(F.broadcast(starts), "_range").withColumn(name, F.col(name) + F.col("_start")).drop("_range", "_start")


def dense_position(df: DataFrame, order: list[Column], bucket_key: Column, name: str = "n", start: int = 1,
                   buckets: int = 64, groups: list[str] | None = None,
                   weight: str | None = None) -> DataFrame:
    """Add every row's position in ``order`` (``start``, start+1, ...), counted
    separately within each combination of ``groups`` when given.

    ``bucket_key`` is a numeric expression that does not decrease along
    ``order`` (usually its first key).  Its range is cut into ``buckets``
    balanced ranges by approximate quantiles (one small aggregate per group);
    rows are numbered inside their range by a window partitioned by range, so
    no task holds more than one range, and each range's offset comes from a
    broadcast-sized table of range counts.  Equal bucket keys share a range,
    so ties are ordered by the rest of ``order``.  A row stands for ``weight``
    positions, of which it gets the first; without it, for one.
    """
    groups = groups or []
    probs = [i / buckets for i in range(1, buckets)]
    keyed = df.withColumn("_bk", bucket_key.cast("double"))
    bounds = keyed.groupBy(*groups).agg(F.array_distinct(F.percentile_approx("_bk", probs, 10000)).alias("_bounds"))
    joined = keyed.join(F.broadcast(bounds), groups) if groups else keyed.crossJoin(F.broadcast(bounds))
    tagged = joined.withColumn("_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_bk")))).drop("_bounds")
    counts = tagged.groupBy(*groups, "_bucket").agg(F.sum(F.col(weight) if weight else F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        *groups, "_bucket",
        F.coalesce(F.sum("_cnt").over(Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    numbered = tagged.withColumn("_rn", F.coalesce(F.sum(weight).over(before), F.lit(0)) + 1 if weight else F.row_number().over(inside))
    return (
        numbered.join(F.broadcast(offsets), [*groups, "_bucket"])
        .withColumn(name, (F.col("_off") + F.col("_rn") - 1 + start).cast("long"))
        .drop("_bucket", "_off", "_rn", "_bk")
    )


def count_below(targets: DataFrame, table: DataFrame, key: str, name: str) -> DataFrame:
    """For a small ``targets`` frame, the number of ``table`` rows whose
    ``key`` is smaller than the target's (its 0-based position when keys are
    unique).  The targets' keys are broadcast; the table is scanned once and
    the partial counts are aggregated per target."""
    keys = targets.select(F.col(key).alias("_t")).distinct()
    pairs = table.select(F.col(key).alias("_k")).join(F.broadcast(keys), F.col("_k") < F.col("_t"))
    below = pairs.groupBy("_t").agg(F.count(F.lit(1)).alias(name))
    return (
        targets.join(F.broadcast(below), targets[key] == below["_t"], "left")
        .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
        .drop("_t")
    )
