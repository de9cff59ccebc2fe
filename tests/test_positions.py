"""Positions among many ties, the learned intents, and snippets of documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sondeo.operators.ordering import position
from sondeo.plans import questions, uploads


@pytest.fixture
def many_tasks(spark):
    """Small tables stay in as many tasks as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tied_rows_are_numbered_in_many_tasks(spark, many_tasks):
    rows = spark.range(20_000).select(F.when(F.col("id") % 5 < 2, 7).otherwise(F.col("id") % 100).alias("score"), "id")
    found = position(rows, [F.desc("score"), F.col("id")], "place").withColumn("task", F.spark_partition_id())
    tasks = found.where("score = 7").groupBy("task").count().collect()
    assert len(tasks) > 2 and max(t["count"] for t in tasks) < 5000  # of more than 8000 tied rows
    got = [(r.score, r.id) for r in found.orderBy("place").collect()]
    assert got == sorted(got, key=lambda r: (-r[0], r[1])) and {r.place for r in found.collect()} == set(range(1, 20_001))
    assert position(rows.limit(0), [F.col("id")]).count() == 0


def test_intents_of_unseen_wordings(spark, data_dir):
    found = questions.intent_model_accuracy(spark, f"{data_dir}/sf0.01").first()
    assert found.held_out >= 40 and found.accuracy >= 0.85


def test_snippets_are_the_first_lines_with_a_word(spark):
    text = "\n".join(["short line", "Nothing of interest stands in here", "The ZEBRAS crossed the river early", "zebra again, in a second line",
                      *[f"line {n} about rivers and the sea" for n in range(9)], "  a zebra at the very end of it all  "])
    docs = spark.createDataFrame([(1, text), (2, "tiny\nfile"), (3, "")], "file_id long, text string")
    asked = [(10, 1, "¿Zebra?  zebra"), (11, 1, "river zebra"), (12, 1, "the sea"), (13, 2, "zebra"), (14, 9, "zebra"), (15, 1, "")]
    found = {}
    for r in uploads.line_snippets(spark.createDataFrame(asked, "question_id long, file_id long, text string"), docs).orderBy("question_id", "snippet_no").collect():
        found.setdefault(r.question_id, []).append((r.snippet_no, r.snippet, r.matched))
    lines = text.split("\n")
    assert found == {
        10: [(1, lines[2], True), (2, lines[3], True), (3, lines[-1].strip(), True)],
        11: [(k + 1, line, True) for k, line in enumerate(lines[2:7])],
        12: [(k + 1, line, False) for k, line in enumerate(lines[1:3] + lines[4:4])] + [(3, next(x for x in lines[4:] if len(x) > 30), False)],
        15: [(k + 1, line, False) for k, line in enumerate(lines[1:3])] + [(3, next(x for x in lines[4:] if len(x) > 30), False)],
    }
