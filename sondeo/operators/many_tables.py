"""Questions about many small tables at once, each answered from its own columns.

Tables are held in long form (``table, col_no, row_no, value``), whatever
their columns, so all questions about all tables are matched and ranked by a
few joins, without a job for each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import group_label, normalize_text
from . import tagging

MANY_VALUES = 80  # a text column with more different values groups nothing


def match_columns(asked: DataFrame, columns: DataFrame, table: str) -> DataFrame:
    """The metric, dimension and date column that each question means.

    ``asked`` has ``table`` and ``qn``, the question's normal form; ``columns``
    has ``table``, col_no, name, role, nonnull, distinct and rows of every
    column.  Returns ``asked`` with ``metric``, ``dimension`` and ``date``,
    structs of col_no and name, null where the table has no such column.
    """
    named = columns.withColumn("cn", normalize_text(F.col("name")))
    qn, cn, role = F.col("qn"), F.col("cn"), F.col("role")
    groups = (role == "categorical") | ((role == "text") & (F.col("distinct") <= MANY_VALUES))
    full = F.col("nonnull") / F.greatest("rows", F.lit(1))
    wanted = {
        "metric": (role == "numeric", tagging.metric_score(qn, cn, full), F.lit(0)),
        "dimension": (groups, tagging.dimension_score(qn, cn, F.col("distinct")), (role == "text").cast("int")),
        "date": (role == "date", tagging.date_score(qn, cn), F.lit(0)),
    }
    best = [F.max_by(F.struct("col_no", "name"), F.when(fits, F.struct(score.alias("score"), (-later).alias("later"), (-F.col("col_no")).alias("place"))))
            .alias(name) for name, (fits, score, later) in wanted.items()]
    return asked.select(table, "qn").distinct().join(named, table).groupBy(table, "qn").agg(*best)


def pair_rankings(cells: DataFrame, pairs: DataFrame, table: str, k: int) -> DataFrame:
    """The ``k`` highest and lowest groups of each pair of columns in ``pairs(table, metric_no, dimension_no)``.

    ``cells`` has ``table``, col_no, row_no, value and ``num``, the value as a
    number.  A row whose dimension is empty or missing counts as 'Sin dato'.
    Returns ``pairs`` with ``highest`` and ``lowest``, arrays of structs of
    place, label and value; pairs without a number have no row.
    """
    numbers = cells.where("num IS NOT NULL").join(pairs.withColumn("col_no", F.col("metric_no")), [table, "col_no"]).drop("col_no", "value")
    labels = cells.select(table, "row_no", F.col("col_no").alias("dimension_no"), "value")
    key = [table, "metric_no", "dimension_no"]
    sums = numbers.join(labels, [table, "row_no", "dimension_no"], "left").groupBy(*key, group_label(F.col("value")).alias("label")).agg(
        F.sum("num").alias("value"))

    def first(name: str, order) -> DataFrame:
        placed = sums.withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy(order, "label"))).where(F.col("place") <= k)
        return placed.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("place", "label", "value"))).alias(name))

    return first("highest", F.desc("value")).join(first("lowest", F.asc("value")), key)


def answer_questions(questions: DataFrame, cells: DataFrame, columns: DataFrame, table: str, most: int = 25) -> DataFrame:
    """Every question with the columns it means in its own table and the ranking they give.

    ``questions`` has question_id, ``table`` and text.  Questions whose tables
    have no columns are left out.  Returns question_id, ``table``, metric,
    dimension, date_col, total, headline, value and labels.
    """
    _, n = tagging.top_n_request(F.col("qn"))
    asked = tagging.tag_questions(questions).select("question_id", table, "qn", n.alias("n"), tagging.asks_lowest(F.col("qn")).alias("lowest"))
    meant = match_columns(asked, columns, table).select(
        table, "qn", F.col("metric.name").alias("metric"), F.col("metric.col_no").alias("metric_no"),
        F.col("dimension.name").alias("dimension"), F.col("dimension.col_no").alias("dimension_no"), F.col("date.name").alias("date_col"))
    totals = cells.groupBy(table, F.col("col_no").alias("metric_no")).agg(F.sum("num").alias("total"))
    pairs = meant.where("metric_no IS NOT NULL AND dimension_no IS NOT NULL").select(table, "metric_no", "dimension_no").distinct()
    ranked = pair_rankings(cells, pairs, table, most)
    answers = meant.join(totals, [table, "metric_no"], "left").join(ranked, [table, "metric_no", "dimension_no"], "left")
    listed = F.slice(F.when(F.col("lowest"), F.col("lowest_groups")).otherwise(F.col("highest")), F.lit(1), F.col("n"))
    listed = F.coalesce(listed, F.array().cast("array<struct<place:int,label:string,value:double>>"))
    return asked.join(answers.withColumnRenamed("lowest", "lowest_groups"), [table, "qn"]).withColumn("listed", listed).select(
        "question_id", table, "metric", "dimension", "date_col", "total", F.get("listed.label", F.lit(0)).alias("headline"),
        F.get("listed.value", F.lit(0)).alias("value"), F.col("listed.label").alias("labels"))
