"""Training corpus from raw documents: filter, deduplicate, decontaminate, pseudonymise, pack.

Every stage takes the documents that the one before it kept, as a table of its
own, so a lost executor or a restart never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sondeo.llm import decontamination, packing, pseudonyms, quality, simhash
from sondeo.sources.tables import new_output_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, scores 0.7 or more; all of them if no label belongs to a document."""
    model = quality.learned(spark, docs, tables_dir)
    if not model.examples:
        return docs
    return docs.where(quality.quality(F.col("text"), F.col("n_chars"), model) >= 0.7)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group.

    Documents are told apart by doc_id and text together: of equal rows one
    stays, rows without doc_id are copies like any other (the last to stay), and
    different texts that share a doc_id are judged each.
    """
    named = F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("~"))
    keyed = docs.withColumn("_key", F.concat(named, F.md5(F.coalesce("text", F.lit("")))))
    copies = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), width=3, max_bits=3).where("doc_id <> component_id")
    return keyed.dropDuplicates(["_key"]).join(copies.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``; those without a doc_id are told apart by their text."""
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256)))
    leaking = decontamination.leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return keyed.join(leaking.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and ``n_chars`` to match."""
    text = pseudonyms.pseudonyms(F.col("text"), pseudonyms.secret_key(spark))["text"]
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokens of all documents with their places in training sequences of 2048 tokens."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's table."""
    folder = new_output_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
