"""Report documents: one JSON document per dataset with its profile and the
answers given to the questions about it.

A document embeds the dataset's column profiles (one entry per column) and
its distinct answers (one entry per analysis, with the number of questions
that received it), so its size is bounded by the dataset's width and the
number of analyses, not by the number of rows or questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile as prof
from ..sources.tables import materialize, new_output_dir
from . import chat
from . import revenue as rplans
from . import uploads as uplans

ANSWER_FIELDS = ["intent", "metric", "dimension", "kind", "headline", "value", "items"]


def _answer_sets(answers: DataFrame) -> DataFrame:
    """dataset key (file_id, null for the revenue table) -> distinct answers."""
    distinct = answers.groupBy("file_id", *ANSWER_FIELDS).agg(F.count(F.lit(1)).alias("questions"))
    return distinct.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("intent", "kind", "metric", "dimension", "headline", "value", "items", "questions"))).alias("answers"))


def analysis_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one report document per dataset (the revenue table and every
    upload analysed as a dataset) as JSON lines; return dataset, report."""
    path = new_output_dir(spark, "analysis_report_export")
    answers = _answer_sets(materialize(chat.chat_question_answers(spark, tables_dir)))
    rev = rplans.revenue(spark, tables_dir)
    cp = materialize(prof.column_types(rev, numbers=True))
    table = prof.table_profile(cp)
    columns = cp.agg(F.array_sort(F.collect_list(F.struct("ordinal", "name", "semantic_type", "role", "missing", "missing_pct", "n_unique"))).alias("columns"))
    rev_doc = table.crossJoin(columns).crossJoin(answers.where(F.col("file_id").isNull()).select("answers")).select(
        F.lit("revenue_records").alias("dataset"),
        F.to_json(F.struct(F.lit("revenue_records").alias("dataset"), F.struct(*table.columns).alias("table"), "columns", "answers")).alias("report"))
    report, _, profiled = uplans.analyse_uploads_full(spark, tables_dir)
    datasets = report.where(F.col("mode") == "dataset")
    cols = profiled.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("col_no", "name", "semantic_type", "role", "nonnull"))).alias("columns"))
    docs = datasets.join(cols, "file_id", "left").join(answers.where(F.col("file_id").isNotNull()), "file_id", "left")
    up_doc = docs.select(
        F.concat(F.lit("upload:"), F.col("file_id").cast("string")).alias("dataset"),
        F.to_json(F.struct(F.col("file_id"), F.struct(*[c for c in report.columns if c != "file_id"]).alias("table"), "columns",
                           F.coalesce(F.col("answers"), F.array()).alias("answers"))).alias("report"))
    rev_doc.unionByName(up_doc).write.json(path)
    return spark.read.schema("dataset string, report string").json(path)
