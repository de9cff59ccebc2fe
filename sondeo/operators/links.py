"""Columns of different tables that share values, so that the tables could be joined on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_links(values: DataFrame) -> DataFrame:
    """Pairs of columns from two tables of one group with at least one common value.

    ``values(group, table, column, kind, value)`` holds one row for each row of
    a table and column; only columns of the same ``kind`` pair, and null or
    empty values link nothing.  The result has ``table_a, column_a, table_b,
    column_b`` with ``table_a`` first in binary order, ``shared`` (common
    different values), ``share_a, share_b`` (their part of each column's own)
    and ``unique_a, unique_b`` (no value stands in two rows).

    Each column's values are counted before they meet, so a value that fills a
    column joins once.
    """
    column = ["group", "table", "column"]
    counted = values.where("value <> ''").groupBy(*column, "kind", "value").agg(F.count("*").alias("n"))
    sizes = counted.groupBy(*column).agg(F.count("*").alias("size"), (F.max("n") == 1).alias("unique"))
    a, b = (counted.select("group", "kind", "value", F.col("table").alias(f"table_{s}"), F.col("column").alias(f"column_{s}")) for s in "ab")
    pairs = (a.join(b, ["group", "kind", "value"]).where("table_a < table_b")
             .groupBy("group", "table_a", "column_a", "table_b", "column_b").agg(F.count("*").alias("shared")))
    for s in "ab":
        own = sizes.select("group", F.col("table").alias(f"table_{s}"), F.col("column").alias(f"column_{s}"),
                           F.col("size").alias(f"size_{s}"), F.col("unique").alias(f"unique_{s}"))
        pairs = pairs.join(own, ["group", f"table_{s}", f"column_{s}"]).withColumn(f"share_{s}", F.col("shared") / F.col(f"size_{s}"))
    return pairs.drop("size_a", "size_b")
