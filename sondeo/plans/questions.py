"""Batch jobs over the questions users ask: normal form, intent and request
tags, column matching against the revenue table, and daily chat activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, normalize_text
from ..operators import profile as prof
from ..operators import tagging
from ..operators.intent import fit_intent_model, held_out, predict_intents
from ..sources.tables import read_table
from .revenue import revenue


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "questions")


def normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagging.tag_questions(questions(spark, tables_dir))


def normalize_question_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every question in the normal form all text rules match against."""
    return questions(spark, tables_dir).select("question_id", normalize_text(F.col("text")).alias("qn"))


def intent_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intent of every question by the ordered keyword rules."""
    q = normalized(spark, tables_dir)
    return q.select("question_id", "qn", tagging.intent(F.col("qn")).alias("intent"))


def smalltalk_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greetings, thanks and short chat without a data request."""
    q = normalized(spark, tables_dir)
    return q.select("question_id", "qn", tagging.is_smalltalk(F.col("qn")).alias("smalltalk"))


def top_n_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many items each question asks for."""
    q = normalized(spark, tables_dir)
    requested, n = tagging.top_n_request(F.col("qn"))
    return q.select("question_id", requested.alias("requested"), n.cast("int").alias("n"))


def granularity_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time granularity each question asks for, if any."""
    q = normalized(spark, tables_dir)
    return q.select("question_id", tagging.granularity_request(F.col("qn")).alias("granularity"))


def chart_type_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart type each question asks for."""
    q = normalized(spark, tables_dir)
    return q.select("question_id", tagging.chart_type_request(F.col("qn")).alias("chart_type"))


def workbook_question_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions about all the sheets of a workbook."""
    q = questions(spark, tables_dir)
    return q.select("question_id", tagging.workbook_overview(F.col("text")).alias("overview"))


# ------------------------------------------------------------------ column match

def _table_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized(spark, tables_dir).where(F.col("file_id").isNull())


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prof.column_types(revenue(spark, tables_dir))
    return p.select("ordinal", "name", "role", "n_unique", "nonnull", "rows", normalize_text(F.col("name")).alias("cn"))


def _numeric_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric-role columns with their non-null counts: the role comes from
    the schema and the counts from one cheap aggregate (no distinct counts)."""
    rev = revenue(spark, tables_dir)
    cols = prof.numeric_role_columns(rev)
    ordinal = {c: i + 1 for i, c in enumerate(rev.columns)}
    counts = rev.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.when(~F.isnan(F.col(c).cast("double")), F.col(c))).alias(f"_n{i}")
                                                          for i, c in enumerate(cols)])
    long = counts.select("rows", F.explode(F.array(*[
        F.struct(F.lit(ordinal[c]).alias("ordinal"), F.lit(c).alias("name"), F.col(f"_n{i}").alias("nonnull")) for i, c in enumerate(cols)
    ])).alias("c")).select("c.*", "rows")
    return long.select("ordinal", "name", "nonnull", "rows", normalize_text(F.col("name")).alias("cn"))


def metric_column_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric column each revenue question most likely means."""
    cand = _numeric_candidates(spark, tables_dir)
    score = tagging.metric_score(F.col("qn"), F.col("cn"), F.col("nonnull") / F.greatest(F.col("rows"), F.lit(1)),
                                 F.col("asked"), F.col("named"))
    return tagging.best_match(_table_questions(spark, tables_dir), cand, score, "metric", tagging.METRIC_HINTS)


def _dimension_candidates(cand: DataFrame, text_limit: F.Column) -> DataFrame:
    cats = cand.where(F.col("role") == "categorical")
    texts = cand.where((F.col("role") == "text") & (F.col("n_unique") <= text_limit)).withColumn("ordinal", F.col("ordinal") + 100000)
    return cats.unionByName(texts)


def dimension_column_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grouping column each revenue question most likely means."""
    cand = _dimension_candidates(_candidates(spark, tables_dir), F.lit(80))
    score = tagging.dimension_score(F.col("qn"), F.col("cn"), F.col("n_unique"), F.col("asked"), F.col("named"))
    return tagging.best_match(_table_questions(spark, tables_dir), cand, score, "dimension", tagging.DIMENSION_HINTS)


def date_column_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date column each revenue question uses."""
    cand = _candidates(spark, tables_dir).where(F.col("role") == "date")
    score = tagging.date_score(F.col("qn"), F.col("cn"))
    return tagging.best_match(_table_questions(spark, tables_dir), cand, score, "date_col")


def entity_column_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column naming the entity whose risk is scored."""
    base = _candidates(spark, tables_dir)
    cand = _dimension_candidates(base, F.greatest(F.lit(200.0), F.col("rows") * 0.9))
    score = tagging.entity_score(F.col("cn"), F.col("n_unique"))
    ent = tagging.best_match(_table_questions(spark, tables_dir), cand, score, "entity")
    dim = dimension_column_match(spark, tables_dir).select("question_id", F.col("dimension"))
    return ent.join(dim, "question_id").select(
        "question_id", F.when(F.col("score") > 0, F.col("entity")).otherwise(F.col("dimension")).alias("entity"))


# ------------------------------------------------------------------ activity

def question_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily questions, sessions, blank, resubmitted and document questions.

    A resubmission repeats the exact text of an earlier question of the same
    session; the window is partitioned by (session, text), so no task holds
    more than one session's repeats of one text.
    """
    q = questions(spark, tables_dir)
    w = Window.partitionBy("session_id", "text").orderBy("asked_at", "question_id")
    q = q.withColumn("_k", F.row_number().over(w))
    return q.groupBy(F.to_date("asked_at").alias("dia")).agg(
        F.count(F.lit(1)).alias("questions"), F.count_distinct("session_id").alias("sessions"),
        F.count_if(is_blank(F.col("text"))).alias("blank"), F.count_if(F.col("_k") > 1).alias("resubmitted"),
        F.count_if(F.col("file_id").isNotNull()).alias("document_questions"),
    ).orderBy("dia")


QUESTION_ACTIVITY_DAILY_SQL = """
WITH q AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, text ORDER BY asked_at, question_id) AS k FROM questions)
SELECT CAST(asked_at AS DATE) AS dia, count(*) AS questions, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE trim(text, ' ' || chr(9) || chr(10) || chr(13)) = '') AS blank,
       count(*) FILTER (WHERE k > 1) AS resubmitted,
       count(*) FILTER (WHERE file_id IS NOT NULL) AS document_questions
FROM q GROUP BY 1 ORDER BY 1
"""


# ------------------------------------------------------------------ learned intents

def intent_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intent of every question from a model trained on the analyst's labels."""
    q = questions(spark, tables_dir)
    model = fit_intent_model(q)
    return predict_intents(model, q)


def intent_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of held-out labelled questions whose predicted intent matches."""
    q = questions(spark, tables_dir)
    pred = intent_model(spark, tables_dir)
    test = q.where(F.col("intent_label").isNotNull() & held_out(F.col("text"))).select("question_id", "intent_label")
    j = test.join(pred, "question_id")
    return j.agg(F.count(F.lit(1)).alias("held_out"), F.avg((F.col("intent") == F.col("intent_label")).cast("double")).alias("accuracy"))
