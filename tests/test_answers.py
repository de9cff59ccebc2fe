"""Shared analyses behind the batch answers, on small made-up totals."""

from __future__ import annotations

from sondeo.operators.stats import exact_median
from sondeo.plans.chat import group_rankings, metric_anomalies, metric_kpis, metric_trends


def test_anomalies_and_trend_of_each_metric(spark):
    rows = [(f"2025-{m:02d}", "sales", 10.0 if m != 4 else 90.0) for m in range(1, 9)]
    rows += [(f"2025-{m:02d}", "flat", 5.0) for m in range(1, 9)]
    rows += [("2025-01", "even", 1.0), ("2025-02", "even", 3.0)]
    totals = spark.createDataFrame(rows, "periodo string, metric string, v double")
    found = {r.metric: (r.periods, r.z_score) for r in metric_anomalies(totals).collect()}
    assert found == {"sales": (["2025-04"], 2.65), "even": (["2025-02", "2025-01"], 1.0)}
    trends = {r.metric: (r.latest_period, r.delta) for r in metric_trends(totals).collect()}
    assert trends == {"sales": ("2025-08", 0.0), "flat": ("2025-08", 0.0), "even": ("2025-02", 2.0)}


def test_kpis_of_each_metric(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (9.0, None)], "a double, b double")
    assert {r.metric: (r.total, r.mean, r.median) for r in metric_kpis(df, ["a", "b"]).collect()} == {
        "a": (12.0, 4.0, 2.0), "b": (2.0, 2.0, 2.0)}


def test_median_where_one_value_holds_most_rows(spark):
    df = spark.range(30_000).selectExpr("CASE WHEN id % 5 < 2 THEN 7.0D ELSE CAST(id % 14 AS double) END AS v")
    values = sorted(r.v for r in df.collect())
    assert exact_median(df, "v").first().median == (values[14_999] + values[15_000]) / 2


def test_labels_are_made_once_for_each_stored_value(spark, capsys):
    rows = spark.createDataFrame([("  Norte ", 1.0), ("Norte", 2.0), (None, 4.0), ("Sur", float("nan"))], "zona string, v double")
    ranked = group_rankings(rows, ["zona"], ["v"])
    assert {(r.label, r.value, r.rank_desc, r.rank_asc) for r in ranked.collect()} == {("Sin dato", 4.0, 1, 2), ("Norte", 3.0, 2, 1)}
    capsys.readouterr()
    ranked.explain("formatted")
    scans = [p for p in capsys.readouterr().out.split("\n\n") if "Generate" in p.split("\n")[0]]
    assert scans and not any("regexp_replace" in p for p in scans)
