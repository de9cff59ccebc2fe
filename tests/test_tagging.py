"""Question rules on made-up questions, with accents, case and odd spacing."""

from __future__ import annotations

from pyspark.sql import functions as F

QUESTIONS = [
    # (made-up question text, intent, smalltalk, requested, n, granularity, chart, overview)
    ("Hola!", "smalltalk", True, None, 10, None, "bar", False),
    ("", "smalltalk", True, None, 10, None, "bar", False),
    ("¿Cuáles son los TOP 5 clientes por ingresos?", "ranking_desc", False, 5, 5, None, "bar", False),
    ("peores 100 productos por ventas", "ranking_asc", False, 100, 25, None, "bar", False),
    ("muéstrame un gráfico de pastel de ventas por canal", "chart", False, None, 10, None, "pie", False),
    ("tendencia mensual de ingresos", "trend", False, None, 10, "M", "line", False),
    ("¿Por qué bajaron las ventas en el Q4?", "change", False, None, 10, "Q", "bar", False),
    ("clientes en riesgo de churn este trimestre", "risk", False, None, 10, "Q", "bar", False),
    ("¿Qué hojas tiene el archivo?", "groupby", False, None, 10, None, "bar", True),
    ("analiza TODAS las hojas del libro", "groupby", False, None, 10, None, "bar", True),
    ("promedio de margen por segmento", "average", False, None, 10, None, "bar", False),
    ("ventas top5 semanal", "trend", False, 5, 5, "W", "bar", False),
]


def test_learned_intents_hold_out_enough_texts(spark, data_dir):
    from sondeo.operators.intent import held_out
    rows = spark.read.parquet(f"{data_dir}/sf0.01/questions.parquet").where("intent_label IS NOT NULL")
    assert rows.agg(F.avg(held_out(F.col("text")).cast("double"))).first()[0] >= 0.2
