"""Different values of wide tables, and the header test of large sheets."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from sondeo.operators import profile, stats


def test_numbers_are_counted_without_their_text(spark, capsys):
    day, big = dt.datetime(2025, 1, 1), 2 ** 53
    rows = spark.createDataFrame(
        [(big, 1.5, day, True, "a"), (big + 1, float("nan"), day + dt.timedelta(microseconds=1), None, "a"), (None, 1.5, None, True, None),
         (None, None, None, None, None)],
        "n long, x double, at timestamp_ntz, yes boolean, word string").withColumn("price", F.lit("2.50").cast("decimal(30,2)"))
    found = {r["name"]: (r.n_unique, r.nonnull) for r in profile.column_profile(rows).collect()}
    assert found == {"n": (2, 2), "x": (1, 2), "at": (2, 2), "yes": (1, 2), "word": (1, 2), "price": (1, 4)}
    capsys.readouterr()
    profile.column_stats(rows).select("name", "n_unique").explain("formatted")
    shuffles = [p.split("Arguments")[0] for p in capsys.readouterr().out.split("\n\n") if re.match(r"\(\d+\) Exchange", p.strip())]
    assert any(set(re.findall(r"(\w+)#", s)) == {"column", "key"} for s in shuffles)


def test_types_need_no_different_numbers(spark, capsys):
    rows = spark.createDataFrame([(1, 1.5, True, "a"), (2, float("nan"), None, "b"), (None, 1.5, True, "c")], "n long, x double, yes boolean, word string")
    same = ["ordinal", "name", "semantic_type", "role", "missing", "missing_pct", "nonnull", "rows", "avg_len"]
    full, types = profile.column_profile(rows), profile.column_types(rows)
    assert sorted(types.select(*same).collect()) == sorted(full.select(*same).collect())
    assert {r.name: r.n_unique for r in types.collect()} == {"n": None, "x": None, "yes": 1, "word": 3}
    counted = profile.column_types(rows, numbers=True)
    assert sorted(counted.select("name", "n_unique").collect()) == sorted(full.select("name", "n_unique").collect())
    capsys.readouterr()
    types.explain()
    assert "xxhash64" not in capsys.readouterr().out


def test_correlations_add_up_one_pair_at_a_time(spark, capsys):
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, None), (3.0, 6.0, 1.0), (4.0, float("nan"), 0.0)], "a double, b double, c double")
    found = stats.correlation_pairs(rows, ["a", "b", "c"])
    assert {(r.metrica_a, r.metrica_b): r.correlacion for r in found.collect()} == {("a", "b"): 1.0, ("b", "c"): -1.0, ("a", "c"): -0.99}
    capsys.readouterr()
    found.explain()
    assert len(set(re.findall(r"partial_covar_pop\([^)]*", capsys.readouterr().out))) == 1
