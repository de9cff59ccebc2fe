"""Batch answers to every question: tag the intent, resolve the columns and
run the matching analysis over the revenue table or the asked file.

Answers are computed once per analysis and shared by all questions that need
it, never once per question: group sums for every (dimension, metric) pair
come from one aggregation over the exploded label columns (map-side partial
aggregation), ranked per pair with a per-partition group limit; KPIs are one
aggregate; trends one aggregate per period.  Questions then join to the
small answer tables by their resolved columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import period_label
from ..functions.numbers import clean_double, round_half_even
from ..functions.text import group_label
from ..operators import profile as prof
from ..operators import tagging, timeline
from ..operators.stats import exact_median
from ..sources.tables import materialize
from . import questions as qplans
from . import revenue as rplans
from . import uploads as uplans
from . import workbooks as wplans

MAX_N = 25
RANKING_INTENTS = ["ranking_desc", "groupby", "chart", "executive_recommendation"]


def _roles(df: DataFrame) -> tuple[list[str], list[str]]:
    """Categorical and numeric column names (a per-column profile reaches
    the driver, never data rows)."""
    rows = prof.column_types(df).select("ordinal", "name", "role").collect()
    rows = sorted(rows, key=lambda r: r["ordinal"])
    return [r["name"] for r in rows if r["role"] == "categorical"], [r["name"] for r in rows if r["role"] == "numeric"]


def group_rankings(df: DataFrame, dims: list[str], metrics: list[str], k: int = MAX_N) -> DataFrame:
    """dimension, metric, label, value, rank_desc, rank_asc: the k best and
    k worst labels of every (dimension, metric) pair.

    Rows are summed by the values as stored, so that each different value, not
    each row, is made a label."""
    stored = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("stored")) for d in dims]))
    base = df.select(stored.alias("l"), *[clean_double(F.col(m)).alias(m) for m in metrics]).select("l.*", *metrics)
    sums = base.groupBy("dimension", "stored").agg(*[F.sum(m).alias(m) for m in metrics])
    sums = sums.groupBy("dimension", group_label(F.col("stored")).alias("label")).agg(*[F.sum(m).alias(m) for m in metrics])
    long = sums.select("dimension", "label", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("m")).select(
        "dimension", "label", "m.metric", "m.value").where(F.col("value").isNotNull())
    # two separate cuts, each a plain `row_number() <= k` so Spark applies a
    # per-partition group limit before the shuffle even for wide dimensions
    part = Window.partitionBy("dimension", "metric")
    top = long.withColumn("_r", F.row_number().over(part.orderBy(F.col("value").desc(), F.col("label")))).where(F.col("_r") <= k)
    bottom = long.withColumn("_r", F.row_number().over(part.orderBy(F.col("value").asc(), F.col("label")))).where(F.col("_r") <= k)
    both = top.select("dimension", "metric", "label", "value", F.col("_r").alias("rank_desc"), F.lit(None).cast("int").alias("rank_asc")) \
        .unionByName(bottom.select("dimension", "metric", "label", "value", F.lit(None).cast("int").alias("rank_desc"), F.col("_r").alias("rank_asc")))
    return both.groupBy("dimension", "metric", "label", "value").agg(F.min("rank_desc").alias("rank_desc"), F.min("rank_asc").alias("rank_asc"))


def metric_kpis(df: DataFrame, metrics: list[str]) -> DataFrame:
    """metric, total, mean, median."""
    row = df.agg(*[f for m in metrics for f in (F.sum(clean_double(F.col(m))).alias(f"s_{m}"), F.avg(clean_double(F.col(m))).alias(f"a_{m}"))])
    kpis = row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"s_{m}").alias("total"), F.col(f"a_{m}").alias("mean")) for m in metrics])).alias("k")).select("k.*")
    values = df.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), clean_double(F.col(m)).alias("v")) for m in metrics])).alias("x"))
    return kpis.join(exact_median(values.select("x.*"), "v", groups=["metric"]), "metric", "left")


def period_totals(df: DataFrame, metrics: list[str], date_col: str = "fecha") -> DataFrame:
    """periodo, metric, v: every metric's total of every period."""
    g = timeline.granularity_frame(df, date_col, "ingresos")
    dated = df.where(F.col(date_col).isNotNull()).crossJoin(F.broadcast(g))
    per = dated.groupBy(period_label(F.col(date_col), F.col("granularity")).alias("periodo")).agg(
        *[F.sum(clean_double(F.col(m))).alias(m) for m in metrics])
    return per.select("periodo", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in metrics])).alias("x")).select(
        "periodo", "x.metric", "x.v").where(F.col("v").isNotNull())


def metric_anomalies(totals: DataFrame, threshold: float = 1.3, limit: int = 10, fallback: int = 5) -> DataFrame:
    """metric, periods (most unusual first), z_score of the first one.

    Periods at least ``threshold`` standard deviations from the metric's mean;
    where there is none, the periods with the largest totals.  A metric whose
    totals are all equal has no row.
    """
    w = Window.partitionBy("metric")
    sd = F.stddev_pop("v").over(w)
    scored = totals.withColumn("_z", round_half_even((F.col("v") - F.avg("v").over(w)) / F.when(sd > 0, sd), 2))
    scored = scored.where(F.col("_z").isNotNull())
    unusual = F.array_sort(F.collect_list(F.when(F.abs("_z") >= threshold, F.struct(-F.abs("_z"), "periodo", "_z"))))
    largest = F.array_sort(F.collect_list(F.struct(-F.col("v"), "periodo", "_z")))
    return scored.groupBy("metric").agg(unusual.alias("_u"), largest.alias("_l")).select(
        "metric", F.when(F.size("_u") > 0, F.slice("_u.periodo", 1, limit)).otherwise(F.slice("_l.periodo", 1, fallback)).alias("periods"),
        F.when(F.size("_u") > 0, F.get("_u._z", F.lit(0))).otherwise(F.get("_l._z", F.lit(0))).alias("z_score"))


def metric_trends(totals: DataFrame) -> DataFrame:
    """metric, latest_period, latest_total, delta (latest minus previous)."""
    w = Window.partitionBy("metric").orderBy(F.col("periodo").desc())
    last = totals.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= 2)
    return last.groupBy("metric").agg(
        F.max_by("periodo", -F.col("_i")).alias("latest_period"), F.max_by("v", -F.col("_i")).alias("latest_total"),
        (F.max_by("v", -F.col("_i")) - F.max(F.when(F.col("_i") == 2, F.col("v")))).alias("delta"))


def chat_question_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """question_id, file_id, intent, metric, dimension, kind, headline, value, items."""
    rev = rplans.revenue(spark, tables_dir)
    dims, metrics = _roles(rev)
    q = qplans.normalized(spark, tables_dir)
    _, n = tagging.top_n_request(F.col("qn"))
    q = q.select("question_id", "file_id", "qn", tagging.intent(F.col("qn")).alias("intent"), n.alias("n"))
    q = materialize(q)
    table_q = q.where(F.col("file_id").isNull())
    table_q = table_q.join(materialize(qplans.metric_column_match(spark, tables_dir)).select("question_id", "metric"), "question_id", "left")
    table_q = table_q.join(materialize(qplans.dimension_column_match(spark, tables_dir)).select("question_id", "dimension"), "question_id", "left")
    table_q = materialize(table_q)

    ranks = materialize(group_rankings(rev, dims, metrics))
    desc = table_q.where(F.col("intent").isin(*RANKING_INTENTS, "ranking_asc")).join(ranks, ["dimension", "metric"])
    desc = desc.where(F.coalesce(F.when(F.col("intent") == "ranking_asc", F.col("rank_asc")).otherwise(F.col("rank_desc")), F.lit(MAX_N + 1)) <= F.col("n"))
    desc = desc.withColumn("_pos", F.when(F.col("intent") == "ranking_asc", F.col("rank_asc")).otherwise(F.col("rank_desc")))
    ranking_answers = desc.groupBy("question_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "label", "value"))), lambda s: s["label"]).alias("items"),
        F.min_by("label", "_pos").alias("headline"), F.min_by("value", "_pos").alias("value"), F.lit("ranking").alias("kind"))

    kpis = materialize(metric_kpis(rev, metrics))
    kpi_q = table_q.where(F.col("intent").isin("total", "average", "summary", "distribution")).join(F.broadcast(kpis), "metric")
    kpi_answers = kpi_q.select("question_id", F.lit(None).cast("array<string>").alias("items"), F.col("metric").alias("headline"),
                               F.when(F.col("intent").isin("total", "summary"), F.col("total")).when(F.col("intent") == "distribution", F.col("median"))
                               .otherwise(F.col("mean")).alias("value"),
                               F.lit("kpi").alias("kind"))

    totals = materialize(period_totals(rev, metrics))
    unusual = table_q.where("intent = 'anomalies'").join(F.broadcast(metric_anomalies(totals)), "metric")
    anomaly_answers = unusual.select("question_id", F.col("periods").alias("items"), F.get("periods", F.lit(0)).alias("headline"),
                                     F.col("z_score").alias("value"), F.lit("anomalies").alias("kind"))
    trends = materialize(metric_trends(totals))
    trend_q = table_q.where(F.col("intent").isin("trend", "change")).join(F.broadcast(trends), "metric")
    trend_answers = trend_q.select("question_id", F.array(F.col("latest_period")).alias("items"), F.col("latest_period").alias("headline"),
                                   F.col("delta").alias("value"), F.lit("trend").alias("kind"))

    risk_top = rplans.risk_by_account(spark, tables_dir).orderBy("posicion").limit(MAX_N)
    risk_row = risk_top.agg(F.transform(F.array_sort(F.collect_list(F.struct("posicion", "cliente"))), lambda s: s["cliente"]).alias("items"),
                            F.min_by("cliente", "posicion").alias("headline"), F.min_by("puntaje_riesgo", "posicion").alias("value"))
    corr_row = rplans.correlation_pairs(spark, tables_dir).where("posicion = 1").select(
        F.array("metrica_a", "metrica_b").alias("items"), F.concat_ws(" ~ ", "metrica_a", "metrica_b").alias("headline"),
        F.col("correlacion").alias("value"))
    words_row = rplans.word_frequency(spark, tables_dir).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("posicion", "palabra"))), lambda s: s["palabra"]).alias("items"),
        F.min_by("palabra", "posicion").alias("headline"), F.min_by("frecuencia", "posicion").cast("double").alias("value"))
    fixed = (
        risk_row.withColumn("intent", F.lit("risk"))
        .unionByName(corr_row.withColumn("intent", F.lit("correlation")))
        .unionByName(words_row.withColumn("intent", F.lit("themes")))
        .withColumn("kind", F.col("intent"))
    )
    fixed = materialize(fixed)
    asked = F.when(F.col("intent") == "risk", F.slice("items", 1, F.col("n"))).otherwise(F.col("items"))
    fixed_answers = table_q.join(F.broadcast(fixed), "intent").select("question_id", asked.alias("items"), "headline", "value", "kind")
    n_cols = F.lit(len(rev.columns)).cast("double")
    other = table_q.where(F.col("intent").isin("profile", "file_assessment", "smalltalk")).select(
        "question_id", F.lit(None).cast("array<string>").alias("items"),
        F.when(F.col("intent") == "smalltalk", F.lit(None)).otherwise(F.lit("columns")).alias("headline"),
        F.when(F.col("intent") == "smalltalk", F.lit(None)).otherwise(n_cols).alias("value"),
        F.when(F.col("intent") == "smalltalk", F.lit("smalltalk")).otherwise(F.lit("profile")).alias("kind"))

    docs = uplans.document_questions(spark, tables_dir).groupBy("question_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("snippet_no", "snippet"))), lambda s: s["snippet"]).alias("items"),
        F.min_by("snippet", "snippet_no").alias("headline"), F.max(F.col("matched").cast("double")).alias("value")).withColumn("kind", F.lit("document"))
    docs = materialize(docs)
    wb, _ = wplans.analyse_workbooks(spark, tables_dir)
    wb_sum = wb.groupBy("workbook_id").agg(
        F.array_sort(F.collect_list("sheet_name")).alias("items"), F.max(F.when(F.col("active"), F.col("sheet_name"))).alias("headline"),
        F.count_if(F.col("status") == "dataset").cast("double").alias("value"))
    wb_sum = materialize(wb_sum)
    wb_answers = q.join(wb_sum, q["file_id"] == wb_sum["workbook_id"]).select(
        "question_id", "items", "headline", "value", F.lit("workbook").alias("kind"))

    answers = materialize(ranking_answers).unionByName(kpi_answers).unionByName(trend_answers).unionByName(anomaly_answers).unionByName(fixed_answers) \
        .unionByName(other).unionByName(docs).unionByName(wb_answers)
    return (
        q.join(table_q.select("question_id", "metric", "dimension"), "question_id", "left")
        .join(answers, "question_id", "left")
        .select("question_id", "file_id", "intent", "metric", "dimension", "kind", "headline", "value", "items")
    )
