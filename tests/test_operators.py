"""Operators on small hand-built tables (nulls, NaN, ties, repeats) against
brute-force Python answers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from sondeo.operators import profile as prof
from sondeo.operators import ranking, stats, timeline
from sondeo.operators.ordering import count_below, dense_position
from sondeo.operators.risk import risk_by_entity
from sondeo.operators.words import top_words

NAN = float("nan")

SALES = [
    # made-up sales lines for the tests
    ("a", 10.0, dt.datetime(2025, 1, 3)), ("a", 5.0, dt.datetime(2025, 2, 3)), (" a ", 1.0, dt.datetime(2025, 2, 4)),
    ("b", NAN, dt.datetime(2025, 1, 5)), ("b", None, dt.datetime(2025, 2, 5)), ("c", 7.0, None),
    (None, 3.0, dt.datetime(2025, 1, 9)), (None, 4.0, dt.datetime(2025, 2, 9)), ("d", -2.0, dt.datetime(2025, 2, 10)),
    ("e", 15.0, dt.datetime(2025, 1, 10)), ("e", 15.0, dt.datetime(2025, 1, 10)),
]


def sales(spark):
    return spark.createDataFrame(SALES, "dim string, v double, d timestamp_ntz")


def brute_groups():
    out = {}
    for dim, v, _ in SALES:
        label = "Sin dato" if dim is None else " ".join(dim.split())
        if v is None or math.isnan(v):
            out.setdefault(label, None)
            continue
        out[label] = (out.get(label) or 0.0) + v
    return {k: v for k, v in out.items() if v is not None}


def test_group_sum_share(spark):
    got = {r.dim: (r.v, r.participacion_pct) for r in ranking.group_sum_share(sales(spark), "dim", "v").collect()}
    want = brute_groups()
    total = sum(want.values())
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k][0], v)
        assert got[k][1] == round(100 * v / total, 2)


def test_ranking_ties_and_order(spark):
    got = ranking.ranking(sales(spark), "dim", "v", n=3).collect()
    assert [(r.posicion, r.dim) for r in got] == [(1, "a"), (2, "e"), (3, "Sin dato")] or [(r.posicion, r.dim) for r in got] == [(1, "e"), (2, "a"), (3, "Sin dato")]
    want = sorted(brute_groups().items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [r.dim for r in got] == [k for k, _ in want]
    asc = ranking.ranking(sales(spark), "dim", "v", n=2, ascending=True).collect()
    assert [r.dim for r in asc] == [k for k, _ in sorted(brute_groups().items(), key=lambda kv: (kv[1], kv[0]))[:2]]


def test_pie_drops_non_positive(spark):
    got = ranking.pie_slices(sales(spark), "dim", "v").collect()
    assert all(r.v > 0 for r in got)
    assert abs(got[-1].cumulative_pct - 100.0) < 0.05


def test_value_counts_share_counts_nulls(spark):
    got = {r.dim: (r.rows, r.share) for r in ranking.value_counts(sales(spark), "dim").collect()}
    assert got["a"] == (2, round(200 / 11, 2)) and None not in got


def test_histogram_fixture(spark):
    vals = [float(i) for i in range(1, 10)] + [10.5, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = stats.histogram(df, "v").collect()
    assert [r.rango for r in got] == ["(0.901, 25.75]", "(25.75, 50.5]", "(50.5, 75.25]", "(75.25, 100.0]"]
    assert [r["count"] for r in got] == [10, 0, 0, 1]
    const = spark.createDataFrame([(5.0,)] * 3, "v double")
    edges = [(r.lower, r.upper) for r in stats.histogram(const, "v").collect()]
    assert math.isclose(edges[0][0], 4.995) and math.isclose(edges[-1][1], 5.005) and len(edges) == 4


def test_histogram_counts_add_up_on_edges(spark):
    vals = [0.0, 0.1, 0.2, 0.30000000000000004, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.0, NAN, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = stats.histogram(df, "v").collect()
    assert sum(r["count"] for r in got) == 12


def test_correlation_skips_constant(spark):
    rows = [(float(i), 2.0 * i + 1, 3.0, (-1.0) ** i) for i in range(10)] + [(None, 1.0, 3.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r.metrica_a, r.metrica_b): r.correlacion for r in stats.correlation_pairs(df, ["a", "b", "c", "d"]).collect()}
    assert got[("a", "b")] == 1.0
    assert not any("c" in k for k in got)
    assert all(-1 <= v <= 1 for v in got.values())


def test_trend_and_drivers_add_up(spark):
    df = sales(spark)
    trend = {r.periodo: r.v for r in timeline.trend(df, "d", "v", "M").collect()}
    assert trend == {"2025-01": 43.0, "2025-02": 8.0}
    pair = timeline.last_two_periods(timeline.trend(df, "d", "v", "M"), "v")
    drivers = timeline.period_drivers(df, "d", "v", "dim", pair, "M").collect()
    assert math.isclose(sum(r.variacion for r in drivers), 8.0 - 43.0)
    sin = [r for r in drivers if r.dim == "Sin dato"][0]
    assert (sin.anterior, sin.actual) == (3.0, 4.0)
    b = [r for r in drivers if r.dim == "b"][0]
    assert (b.anterior, b.actual, b.variacion_pct) == (0.0, 0.0, None)


def test_auto_granularity(spark):
    df = sales(spark)
    assert timeline.granularity_frame(df, "d", "v").first().granularity == "D"
    long = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1.0), (dt.datetime(2025, 1, 4), 1.0)], "d timestamp_ntz, v double")
    assert timeline.granularity_frame(long, "d", "v").first().granularity == "M"


def test_anomalies_fallback_and_constant(spark):
    df = spark.createDataFrame([(f"p{i}", float(v)) for i, v in enumerate([10, 11, 10, 11, 10, 11])], "p string, v double")
    got = stats.zscore_anomalies(df, "v", "p").collect()
    assert len(got) == 5 and all(r.v == 11.0 for r in got[:3])
    const = spark.createDataFrame([("x", 1.0), ("y", 1.0)], "p string, v double")
    assert stats.zscore_anomalies(const, "v", "p").count() == 0
    spike = spark.createDataFrame([(f"p{i}", 1.0) for i in range(20)] + [("zz", 50.0)], "p string, v double")
    top = stats.zscore_anomalies(spike, "v", "p").collect()
    assert top[0].p == "zz" and top[0].severidad == "Alta"


def test_minmax_constant_is_zero(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, None)], "k int, h double")
    assert [r.n for r in stats.minmax_normalise(df, "h", "n").orderBy("k").collect()] == [0.0, 0.0, 0.0]
    df2 = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, None)], "k int, h double")
    assert [r.n for r in stats.minmax_normalise(df2, "h", "n").orderBy("k").collect()] == [0.0, 1.0, None]


def test_positions_are_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    got = dense_position(df, [F.col("k")], F.col("k"), "n", buckets=16).collect()
    assert sorted((r.k, r.n) for r in got) == [(i, i + 1) for i in range(5000)]
    targets = spark.createDataFrame([(10,), (4999,), (0,)], "k long")
    below = {r.k: r.b for r in count_below(targets, df, "k", "b").collect()}
    assert below == {10: 10, 4999: 4999, 0: 0}


def test_risk_scores_in_range(spark):
    rows = [("x", dt.datetime(2025, 1, 1), 10.0, 1, 9, 10.0), ("x", dt.datetime(2025, 3, 1), 5.0, 5, None, 80.0),
            ("y", dt.datetime(2025, 3, 2), None, 0, 10, 0.0), (None, None, 1.0, None, 5, None)]
    df = spark.createDataFrame(rows, "c string, d timestamp_ntz, m double, t long, nps long, r double")
    got = risk_by_entity(df, "c", "d", "m", negative=["t"], positive=["nps"], risk=["r"]).collect()
    assert [r.posicion for r in got] == [1, 2, 3]
    assert all(0 <= r.puntaje_riesgo <= 100 for r in got)
    x = [r for r in got if r.c == "x"][0]
    # row 1: 30*0.2 + 30*(1-0.8) + 75*0.125 + 25*(60/60); row 2: 30*1 + 30 + 75*1 + 25/60 -> clipped to 100
    r1 = 30 * 0.2 + 30 * 0.2 + 75 * 0.125 + 25 * 1.0
    assert x.puntaje_riesgo == round((r1 + 100) / 2, 1) and x.m == 15.0


def test_semantic_types_and_profile(spark):
    rows = [(i, f"cat{i % 3}", "x" * 60 + str(i), None, i * 1.5, dt.datetime(2025, 1, 1 + i % 20), "si" if i % 2 else "no")
            for i in range(120)]
    df = spark.createDataFrame(rows, "record_id long, cat string, txt string, empty string, amount double, d timestamp_ntz, flag string")
    p = {r.name: r for r in prof.column_profile(df).collect()}
    assert [p[c].semantic_type for c in ["record_id", "cat", "txt", "empty", "amount", "d", "flag"]] == [
        "id", "categorica", "texto", "vacia", "numerica", "fecha", "boolean"]
    assert p["amount"].median == 89.25 and p["empty"].missing == 120 and p["cat"].n_unique == 3
    t = prof.table_profile(prof.column_profile(df)).first()
    assert t.numeric_columns == ["amount"] and t.categorical_columns == ["cat", "flag"] and t.text_columns == ["txt"]
    top = prof.top_values(df, prof.column_profile(df), 2).where("name = 'cat'").orderBy("rank").collect()
    assert [(r.value, r["count"]) for r in top] == [("cat0", 40), ("cat1", 40)]


def test_top_words(spark):
    rows = [("El cliente 2abc y a1b2 9zz9z",), ("Cliente  CLIENTE soporte",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [(r.palabra, r.frecuencia) for r in top_words(df, "t", ["el", "y"], 3).collect()]
    assert got == [("cliente", 3), ("a1b2", 1), ("abc", 1)]


def test_exact_median_without_gathering(spark):
    import random
    rnd = random.Random(7)
    for n in (0, 1, 2, 5, 1000, 20001):
        vals = [float(rnd.randint(-50, 50)) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
        got = stats.exact_median(df, "v").first().median
        s = sorted(vals)
        want = None if n == 0 else (s[(n - 1) // 2] + s[n // 2]) / 2
        assert got == want, (n, got, want)


def test_exact_median_per_group(spark):
    rows = [("a", float(i)) for i in range(11)] + [("b", float(i % 3)) for i in range(8)] + [("c", None)]
    got = {r.g: r.median for r in stats.exact_median(spark.createDataFrame(rows, "g string, v double"), "v", groups=["g"]).collect()}
    assert got == {"a": 5.0, "b": 1.0}
