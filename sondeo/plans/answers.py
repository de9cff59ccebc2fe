"""Answers in words and figures: owners' briefings, comment themes, the plan of each question and its scatter chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import period_label
from ..functions.numbers import clean_double, format_amount
from ..functions.phrases import sentence
from ..functions.text import group_label, normal_name, normalize_text
from ..operators import profile, stats, tagging, timeline
from ..operators.themes import themes
from ..sources.tables import materialize
from . import questions
from .revenue import DATE, METRIC, STOP_WORDS, revenue

BRIEFING = "ingresos totaliza {total} con promedio de {mean}. La mayor concentración está en {leader} con {leader_total}."
MOVEMENT = " El último periodo cambió {change_pct}% frente a {previous_period}."


def owner_briefings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One paragraph for each account owner with the figures of their own accounts."""
    return briefings(revenue(spark, tables_dir), "responsable_cuenta", "cliente", DATE, METRIC)


def briefings(df: DataFrame, owner: str, part: str, date_col: str, metric: str) -> DataFrame:
    """Total, mean, leading part and last movement of every owner, as figures and as text.

    Sums of each owner's parts come first, so an owner or part with very many
    rows is one partial sum for each task.
    """
    pair = timeline.last_two_periods(timeline.trend_auto(df, date_col, metric), metric)
    pair = pair.crossJoin(timeline.granularity_frame(df, date_col, metric)).select("previous_period", "latest_period", "granularity")
    rows = df.select(group_label(F.col(owner)).alias(owner), group_label(F.col(part)).alias("part"), F.col(date_col).alias("day"),
                     clean_double(F.col(metric)).alias("v")).where("v IS NOT NULL")
    rows = rows.join(F.broadcast(pair), how="left").withColumn("period", period_label(F.col("day"), F.col("granularity")))
    parts = rows.groupBy(owner, "part").agg(
        F.sum("v").alias("total"), F.count("v").alias("n"), F.max("previous_period").alias("previous_period"),
        F.sum(F.when(F.col("period") == F.col("previous_period"), F.col("v"))).alias("previous"),
        F.sum(F.when(F.col("period") == F.col("latest_period"), F.col("v"))).alias("latest"))
    nothing = F.lit(0.0)
    owners = parts.groupBy(owner).agg(
        F.sum("total").alias("total"), (F.sum("total") / F.sum("n")).alias("mean"),
        F.min_by(F.struct("part", "total"), F.struct(-F.col("total"), F.col("part"))).alias("leader"), F.max("previous_period").alias("previous_period"),
        timeline.change_pct(F.coalesce(F.sum("previous"), nothing), F.coalesce(F.sum("latest"), nothing)).alias("change_pct"))
    figures = owners.select(owner, "total", "mean", F.col("leader.part").alias("leader"), F.col("leader.total").alias("leader_total"), "previous_period",
                            F.when(F.col("previous_period").isNotNull(), F.col("change_pct")).alias("change_pct"))
    words = {n: format_amount(F.col(n)) for n in ("total", "mean", "leader_total", "change_pct")} | {n: F.col(n) for n in ("leader", "previous_period")}
    return figures.withColumn("briefing", F.concat(sentence(BRIEFING, **words), F.coalesce(sentence(MOVEMENT, **words), F.lit(""))))


def comment_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every different revenue comment with its lines and its theme."""
    said = revenue(spark, tables_dir).groupBy(normalize_text(F.col("comentarios")).alias("text")).agg(F.count("*").alias("lines")).where("text <> ''")
    return themes(said, STOP_WORDS).select(F.col("text").alias("comentario"), F.col("lines").alias("lineas"), F.col("theme").alias("tema"))


def question_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every revenue question is answered with, in readers' words."""
    qn = F.col("qn")
    asked = questions.normalized(spark, tables_dir).where("file_id IS NULL").select(
        "question_id", tagging.intent(qn).alias("intent"), tagging.granularity_request(qn).alias("asked_granularity"))
    for match, name, out in ((questions.metric_column_match, "metric", "metrica"), (questions.dimension_column_match, "dimension", "dimension"),
                             (questions.date_column_match, "date_col", "fecha")):
        asked = asked.join(match(spark, tables_dir).select("question_id", F.coalesce(name, F.lit("no detectada")).alias(out)), "question_id")
    return asked.select("question_id", "intent", tagging.readable(F.col("intent"), tagging.READABLE_INTENT, "segmentación").alias("intencion"),
                        "metrica", "dimension", "fecha",
                        tagging.readable(F.col("asked_granularity"), tagging.READABLE_GRANULARITY, "automática").alias("granularidad"))


def scatter_by_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two metrics that each question for a scatter chart means, and their relation."""
    asked = questions.normalized(spark, tables_dir).where(F.col("file_id").isNull() & (tagging.chart_type_request(F.col("qn")) == "scatter"))
    asked = asked.join(questions.metric_column_match(spark, tables_dir).select("question_id", "metric"), "question_id")
    return scatter_answers(asked, revenue(spark, tables_dir))


def scatter_answers(asked: DataFrame, rows: DataFrame) -> DataFrame:
    """The relation of two numeric columns of ``rows`` for each of ``asked(question_id, qn, metric)``.

    Columns that the question names come first, in their order, then the
    others; the question's metric leads where the question does not name it.
    """
    columns = profile.numeric_role_columns(rows)
    everyone = F.array(*map(F.lit, columns)).cast("array<string>")
    named = F.array_compact(F.array(*[F.when(F.contains("qn", F.lit(normal_name(c))), F.lit(c)) for c in columns]).cast("array<string>"))
    led = F.when(F.array_contains(named, F.col("metric")), named).otherwise(F.array_compact(F.concat(F.array("metric"), named)))
    order = F.array_union(F.coalesce(led, named), everyone)
    meant = materialize(asked.select("question_id", F.get(order, F.lit(0)).alias("metric_x"), F.get(order, F.lit(1)).alias("metric_y")))
    pairs = [tuple(p) for p in meant.where("metric_y IS NOT NULL").select("metric_x", "metric_y").distinct().collect()]  # pairs of columns
    return meant.join(F.broadcast(stats.pair_relations(rows, pairs)), ["metric_x", "metric_y"], "left").select(
        "question_id", "metric_x", "metric_y", F.when(F.col("metric_y").isNotNull(), F.coalesce("pairs", F.lit(0))).alias("pairs"),
        "correlacion", "x_min", "x_max", "y_min", "y_max")
