"""Answers about uploaded files, scatter charts, briefings, themes and plans."""

from __future__ import annotations

import datetime as dt
import re
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from sondeo.operators.themes import themes
from sondeo.plans import answers, uploads

# Invented files: equal column names with other values, a metric that only one file has, a document.
SALES = """Cliente;Región;Ventas;Fecha
Ana;Sur;1200.50;2025-03-04
Ana;Norte;300;2025-03-05
Beto;Sur;2000;2025-03-06
Caro;;100.25;2025-03-07
Beto;Norte;-50;2025-03-08
"""
HOURS = """cliente,horas,costo
ana,2.5,10
beto,1.5,400
ana,4,20
dora,,5
"""
NOTE = "solo una columna\nde texto\n"
FILES = {1: ("a.csv", SALES), 2: ("b.CSV", HOURS), 3: ("c.csv", NOTE)}
ASKED = [
    (10, 1, "ventas por cliente"), (11, 1, "VENTAS  por CLIENTE"), (12, 1, "peores 2 regiones por ventas"), (13, 2, "horas por cliente"),
    (14, 2, ""), (15, 3, "ventas"), (16, 2, "top 1 cliente por costo"),
]


@pytest.fixture(scope="module")
def file_answers(spark):
    @cache
    def answer(*keep):
        files = [(k, name, bytearray(text, "utf-8"), dt.datetime(2025, 1, 1)) for k, (name, text) in FILES.items() if k in keep]
        parts = uploads.analyse_uploads_parts(spark, "", spark.createDataFrame(files, "file_id long, file_name string, content binary, uploaded_at timestamp"))
        asked = spark.createDataFrame([q for q in ASKED if q[1] in keep], "question_id long, file_id long, text string")
        return {r.question_id: r for r in uploads.answer_upload_questions(asked, parts).collect()}

    return answer


def test_files_answer_from_their_own_columns(file_answers):
    found = file_answers(1, 2, 3)
    assert set(found) == {10, 11, 12, 13, 14, 16}
    assert found[10][2:] == ("Ventas", "Cliente", "Fecha", pytest.approx(3550.75), "Beto", 1950.0, ["Beto", "Ana", "Caro"])
    assert found[11][1:] == found[10][1:]
    assert (found[12].dimension, found[12].labels, found[12].value) == ("Región", ["Sin dato", "Norte"], 100.25)
    assert found[13][2:] == ("horas", "cliente", None, 8.0, "ana", 6.5, ["ana", "beto"])
    assert (found[16].metric, found[16].labels, found[16].total) == ("costo", ["beto"], 435.0)
    assert found[14].metric in ("horas", "costo") and found[14].dimension == "cliente"


def test_other_files_never_matter(file_answers):
    assert file_answers(2) == {k: r for k, r in file_answers(1, 2, 3).items() if r.file_id == 2}


def test_scatter_takes_named_metrics_first(spark):
    rows = spark.createDataFrame([(1, 1.0, 2, 9.0), (2, 2.0, 4, None), (3, 3.0, 6, float("nan")), (4, None, 8, 1.0)],
                                 "record_id long, precio double, cantidad int, margen double")
    rows = rows.select("record_id", "precio", "cantidad", "margen", F.lit("x").alias("nota")).withColumnRenamed("record_id", "id")
    asked = [(1, "grafico de dispersion", "margen"), (2, "cantidad vs precio scatter", "cantidad"), (3, "scatter margen", "margen"), (4, "scatter", None)]
    found = {r.question_id: tuple(r)[1:] for r in answers.scatter_answers(spark.createDataFrame(asked, "question_id long, qn string, metric string"), rows).collect()}
    assert found[1][:4] == ("margen", "precio", 1, None)
    assert found[2] == ("precio", "cantidad", 3, 1.0, 1.0, 3.0, 2.0, 6.0)
    assert found[3] == found[1] and found[4] == found[2]
    alone = answers.scatter_answers(spark.createDataFrame([(1, "scatter", "precio")], "question_id long, qn string, metric string"), rows.select("precio", "nota"))
    assert tuple(alone.first()) == (1, "precio", *[None] * 7)


def test_briefings_tell_leader_and_movement(spark):
    day = dt.datetime
    rows = [("Ana", "X", day(2025, 1, 5), 1000.0), ("Ana", "Y", day(2025, 2, 5), 500.0), ("Ana", "X", day(2025, 3, 20), 750.0), ("Ana", None, None, 10.0),
            ("Beto", "Z", day(2025, 2, 1), 0.5), ("Beto", "Z", day(2025, 2, 1), 0.5), ("Beto", "W", day(2025, 2, 1), 1.0), (None, "X", day(2025, 2, 7), float("nan"))]
    table = spark.createDataFrame(rows, "owner string, part string, day timestamp_ntz, v double")
    found = {r.owner: r for r in answers.briefings(table, "owner", "part", "day", "v").collect()}
    assert set(found) == {"Ana", "Beto"} and sum(r.total for r in found.values()) == 2262.0
    assert found["Ana"].briefing == ("ingresos totaliza 2.26K con promedio de 565. La mayor concentración está en X con 1.75K."
                                     " El último periodo cambió 50% frente a 2025-02.")
    assert (found["Beto"].leader, found["Beto"].change_pct) == ("W", -100.0)
    early = answers.briefings(table.where("day < '2025-01-31'"), "owner", "part", "day", "v").first()
    assert early.change_pct is None and early.briefing.endswith("está en X con 1K.") or early.briefing.endswith("está en X con 1.00K.")


def test_themes_hold_together(spark, data_dir):
    rows = answers.comment_themes(spark, f"{data_dir}/sf0.01").collect()
    assert len({r.comentario for r in rows}) == len(rows) and 10 <= len({r.tema for r in rows}) <= 20
    sizes = {t: sum(r.lineas for r in rows if r.tema == t) for t in {r.tema for r in rows}}
    assert [sizes[t] for t in sorted(sizes)] == sorted(sizes.values(), reverse=True) and min(sizes) == 1
    words = [set(re.findall("[a-z][a-z0-9_]{2,}", r.comentario)) - set(answers.STOP_WORDS) for r in rows]
    likeness = {True: [], False: []}
    for a, b in combinations(range(len(rows)), 2):
        likeness[rows[a].tema == rows[b].tema].append(len(words[a] & words[b]) / max(1, len(words[a] | words[b])))
    within, across = (sum(x) / len(x) for x in (likeness[True], likeness[False]))
    assert within >= 3 * across


def test_few_or_equal_texts_still_make_themes(spark):
    def found(texts):
        table = spark.createDataFrame([(t, 1) for t in texts], "text string, lines long")
        return {r.text: r.theme for r in themes(table, ["the"]).collect()}

    assert sorted(found(["elk", "moon", "12"]).values()) == [1, 2, 3]
    alike = found([f"the elk {n}" for n in range(15)])  # numbers are no words, so all sets are equal
    assert len(alike) == 15 and len(set(alike.values())) == 10
    assert found([]) == {}


def test_plans_name_every_part(spark, data_dir):
    found = answers.question_plans(spark, f"{data_dir}/sf0.001")
    asked = spark.read.parquet(f"{data_dir}/sf0.001/questions.parquet").where("file_id IS NULL")
    rows = {r.question_id: r for r in found.collect()}
    assert set(rows) == {r.question_id for r in asked.collect()}
    for r in asked.collect():
        if "promedio de ingresos" in r.text.lower():
            assert (rows[r.question_id].intencion, rows[r.question_id].metrica) == ("promedio", "ingresos")
    assert {r.granularidad for r in rows.values()} <= {"diaria", "semanal", "mensual", "trimestral", "anual", "automática"}
    assert all(r.intencion and r.metrica and r.dimension and r.fecha == "fecha" for r in rows.values())
