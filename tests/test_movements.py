"""Revenue bridge, forecasts and support cost by plan on hand-built lines."""

from __future__ import annotations

from datetime import datetime as at

import pytest

from sondeo.plans import movements

COLUMNS = "record_id long, fecha timestamp_ntz, cliente string, plan string, ingresos double, margen_bruto double, riesgo_churn double, cargado_en timestamp_ntz"


def lines(spark, rows):
    return spark.createDataFrame([(k, day, who, plan, v, None, None, at(2025, 12, 1)) for k, (day, who, plan, v) in enumerate(rows)], COLUMNS)


def test_bridge_explains_every_month(spark):
    rows = [(at(2025, 1, 3), "Ana", None, 10.0), (at(2025, 1, 9), "Beto", None, 5.0), (at(2025, 2, 1), " ANA", None, 12.0),
            (at(2025, 4, 1), "Beto", None, 7.0), (at(2025, 4, 2), "Ana", None, 1.0), (at(2025, 4, 5), None, None, 2.0), (at(2025, 5, 5), "ana", None, 1.0),
            (None, "Ana", None, 99.0), (at(2025, 6, 5), "ana", None, float("nan"))]
    found = sorted(tuple(r) for r in movements.bridge(lines(spark, rows)).collect())
    assert found == [
        ("2025-01", 0.0, 15.0, 0.0, 0.0, 0.0, 0.0, 15.0, 2, 0), ("2025-02", 15.0, 0.0, 0.0, 2.0, 0.0, -5.0, 12.0, 0, 1),
        ("2025-03", 12.0, 0.0, 0.0, 0.0, 0.0, -12.0, 0.0, 0, 1), ("2025-04", 0.0, 2.0, 8.0, 0.0, 0.0, 0.0, 10.0, 1, 0),
        ("2025-05", 10.0, 0.0, 0.0, 0.0, 0.0, -9.0, 1.0, 0, 2)]
    assert movements.bridge(lines(spark, rows).limit(0)).count() == 0


def test_forecasts_use_earlier_quarters_only(spark):
    rows = [(at(2024, 2, 1), "Ana", None, 10.0), (at(2024, 8, 1), "Ana", None, 30.0), (at(2024, 11, 1), "Ana", None, 20.0), (at(2025, 2, 1), "Ana", None, 500.0),
            (at(2025, 3, 1), "Nueva", None, 8.0), (at(2024, 12, 31), "Beto", None, 6.0)]
    found = {(r.cuenta, r.periodo): (r.pronostico, r.real) for r in movements.forecasts(lines(spark, rows)).collect()}
    assert found == {("ana", "2025Q1"): (15.0, 500.0), ("ana", "2025Q2"): (25.0, None), ("nueva", "2025Q2"): (8.0, None),
                     ("beto", "2025Q1"): (6.0, 0.0), ("beto", "2025Q2"): (3.0, None)}


def test_tickets_cost_the_plan_of_their_day(spark):
    rows = [(at(2025, 1, 5, 9), "Ana", "Básico", 1.0), (at(2025, 3, 5, 9), "Ana", "Pro", 1.0), (at(2025, 3, 5, 9), "ANA", "PRO ", 1.0), (at(2025, 1, 1), None, "Pro", 1.0)]
    tickets = spark.createDataFrame(
        [("T1", at(2025, 1, 5, 1), "ana", 1.0, 10.0), ("T1", at(2025, 3, 4), "Ana", 1.0, 20.0), ("T2", at(2025, 3, 5), "Ana", None, 40.0),
         ("T3", at(2025, 1, 4), "Ana", 2.0, 80.0), ("T4", None, "Ana", 1.0, None), ("T5", at(2025, 4, 1), "Zoe", 1.0, 160.0), ("T6", at(2025, 4, 1), None, 1.0, 320.0)],
        "ticket string, fecha timestamp_ntz, cliente string, horas double, costo double")
    found = {r.plan: tuple(r)[1:] for r in movements.plan_costs(tickets, lines(spark, rows)).collect()}
    assert found == {"basico": (1, 1, 2.0, 30.0), "pro": (1, 1, 0.0, 40.0), "sin dato": (4, 2, 5.0, pytest.approx(560.0))}
