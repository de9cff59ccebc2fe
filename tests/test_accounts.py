"""Account analyses on hand-built lines, and rankings by question against the plain ranking."""

from __future__ import annotations

from datetime import datetime as at

from sondeo.operators import ranking
from sondeo.plans import accounts, rankings, revenue

LINES = "record_id long, fecha timestamp_ntz, cliente string, ingresos double, margen_bruto double, riesgo_churn double, cargado_en timestamp_ntz"


def lines(spark):
    rows = [
        (1, at(2025, 1, 5), "Ácme", 100.0, 40.0, None, at(2025, 1, 6)),
        (1, at(2025, 1, 5), " ACME ", 80.0, 30.0, None, at(2025, 2, 1)),  # restated at the very close
        (1, at(2025, 1, 5), " ACME ", 80.0, 30.0, None, at(2025, 2, 1)),
        (2, at(2025, 1, 9), "Beta", 50.0, 10.0, None, at(2025, 3, 1)),  # late
        (3, at(2025, 3, 1), "acme", float("nan"), None, None, at(2025, 3, 2)),
        (4, None, None, 7.0, 1.0, None, at(2025, 3, 2)),
    ]
    return spark.createDataFrame(rows, LINES)


def test_month_revisions(spark):
    found = {r.periodo: tuple(r)[1:] for r in accounts.month_revisions(lines(spark)).collect()}
    assert found == {"2025-01": (100.0, 130.0, 30.0, 30.0, 1), "2025-03": (0.0, 0.0, 0.0, None, 0)}


def test_retention(spark):
    found = sorted(tuple(r) for r in accounts.retention(lines(spark)).collect())
    assert found == [("2025-01", "2025-01", 0, 2, 2, 100.0), ("2025-01", "2025-03", 2, 1, 2, 50.0)]


def test_profitability(spark):
    tickets = spark.createDataFrame([("T1", "Acme", 2.0, 25.0), ("T1", "ACME", 1.0, 10.0), ("T2", "Gamma", None, 5.0)],
                                    "ticket string, cliente string, horas double, costo double")
    found = {r.cuenta: tuple(r)[1:] for r in accounts.profitability(lines(spark), tickets).collect()}
    assert found == {"acme": (80.0, 30.0, 1, 3.0, 35.0, -5.0), "beta": (50.0, 10.0, 0, 0.0, 0.0, 10.0),
                     "gamma": (0.0, 0.0, 1, 0.0, 5.0, -5.0), "sin dato": (7.0, 1.0, 0, 0.0, 0.0, 1.0)}


def test_ranking_by_question_equals_the_ranking(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = rankings.ranking_by_question(spark, folder).collect()
    metric, dimension = found[0].metric, found[0].dimension
    grouped = ranking.group_sum_share(revenue.revenue(spark, folder), dimension, metric).collect()
    best = sorted(grouped, key=lambda r: (-r[metric], r[dimension]))
    worst = sorted(grouped, key=lambda r: (r[metric], r[dimension]))
    asked = {}
    for r in found:
        if (r.metric, r.dimension) == (metric, dimension):
            asked.setdefault(r.question_id, []).append((r.posicion, r.label, r.participacion_pct))
    for rows in asked.values():
        rows.sort()
        assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1))
        assert [r[1:] for r in rows] in [[(g[dimension], g.participacion_pct) for g in order[:len(rows)]] for order in (best, worst)]
