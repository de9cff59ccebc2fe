"""Rankings that questions ask for, each with its own metric, grouping, direction and length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import pct
from ..operators import tagging
from ..sources.tables import materialize
from . import questions
from .chat import group_rankings, metric_kpis
from .revenue import revenue


def ranking_by_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """question_id, posicion, metric, dimension, label, valor, participacion_pct.

    Every pair of metric and grouping that any question means is ranked once;
    questions then take the first n labels of their pair.
    """
    _, n = tagging.top_n_request(F.col("qn"))
    asked = questions.normalized(spark, tables_dir).where("file_id IS NULL").select(
        "question_id", n.alias("n"), tagging.asks_lowest(F.col("qn")).alias("lowest"))
    meant = materialize(
        asked.join(questions.metric_column_match(spark, tables_dir).select("question_id", "metric"), "question_id")
        .join(questions.dimension_column_match(spark, tables_dir).select("question_id", "dimension"), "question_id")
        .where("metric IS NOT NULL AND dimension IS NOT NULL"))
    pairs = meant.select("metric", "dimension").distinct().collect()  # at most one for each pair of columns
    rows, metrics = revenue(spark, tables_dir), sorted({p.metric for p in pairs})
    if not pairs:
        return meant.select("question_id", F.lit(1).alias("posicion"), "metric", "dimension", F.lit("").alias("label"),
                            F.lit(0.0).alias("valor"), F.lit(0.0).alias("participacion_pct"))
    ranked = group_rankings(rows, sorted({p.dimension for p in pairs}), metrics).join(
        metric_kpis(rows, metrics).select("metric", "total"), "metric")
    ranked = ranked.withColumn("place", F.explode(F.array(
        F.struct(F.lit(False).alias("lowest"), F.col("rank_desc").alias("posicion")),
        F.struct(F.lit(True).alias("lowest"), F.col("rank_asc").alias("posicion"))))).select(
        "metric", "dimension", "label", F.col("value").cast("double").alias("valor"), "place.*",
        pct(F.col("value"), F.col("total")).alias("participacion_pct"))
    return meant.join(ranked, ["metric", "dimension", "lowest"]).where("posicion <= n").select(
        "question_id", "posicion", "metric", "dimension", "label", "valor", "participacion_pct")
