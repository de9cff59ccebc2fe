"""Column functions against hand-computed expectations, odd inputs included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from normal_form import normal_form
from sondeo.functions.dates import parse_mixed_date, period_label
from sondeo.functions.numbers import anglo_reading, format_amount, latin_reading, pct
from sondeo.functions.text import clip_text, group_label, normalize_text


def test_normalize_text_examples(spark):
    rows = [("Ñandú Ölç ß ﬁ ½ x² Ø ﬀ",), ("Straße",), ("snake_case-Id",), ("Æon",), ("  ",), (None,), ("😀 Hola!!",),
            ("İstanbul ǅ ⅓ №5",), ("México",)]
    got = spark.createDataFrame(rows, "t string").select("t", normalize_text(F.col("t")).alias("n")).collect()
    expect = {"Ñandú Ölç ß ﬁ ½ x² Ø ﬀ": "nandu olc fi 1 2 x2 ff", "Straße": "stra e", "snake_case-Id": "snake case id",
              "Æon": "on", "  ": "", None: "", "😀 Hola!!": "hola", "México": "mexico"}
    for r in got:
        assert r.n == normal_form(r.t)
        if r.t in expect:
            assert r.n == expect[r.t]


def test_normalize_text_matches_python_on_all_codepoints(spark):
    # every character of the folded blocks, between two letters
    chars = [chr(c) for c in list(range(0x80, 0x3400)) + list(range(0xFB00, 0xFB50)) + list(range(0xFF00, 0xFFF0))
             if not (0xD800 <= c <= 0xDFFF)]
    rows = [("a" + ch + "b",) for ch in chars]
    got = spark.createDataFrame(rows, "t string").select("t", normalize_text(F.col("t")).alias("n")).collect()
    bad = [(r.t, r.n, normal_form(r.t)) for r in got if r.n != normal_form(r.t)]
    assert not bad, bad[:10]


def test_clip_and_label(spark):
    long = "x" * 100
    rows = [("  a \n\t b  ",), (long,), (None,), ("y" * 79 + " " + "z" * 10,)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(clip_text(F.col("t"), 80).alias("c"), group_label(F.col("t")).alias("g")).collect()
    assert got[0].c == "a b" and got[0].g == "a b"
    assert got[1].c == "x" * 79 + "..." and len(got[1].c) == 82
    assert got[2].c is None and got[2].g == "Sin dato"
    assert got[3].g == "y" * 79 + "..."


def test_number_readings(spark):
    cases = {
        "1,234.56": (1234.56, 1.23456), "1.234,56": (1.23456, 1234.56), "1.234.567,89": (None, 1234567.89),
        "$1,234": (1234.0, 1.234), "50%": (50.0, 50.0), "(123)": (123.0, 123.0), "-": (None, None),
        "1-2": (None, None), "2025-01-05": (None, None), "15/03/2025": (15032025.0, 15032025.0), "": (None, None),
        "3.0 h": (3.0, 30.0), "1,5": (15.0, 1.5),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    for r in df.select("t", anglo_reading(F.col("t")).alias("a"), latin_reading(F.col("t")).alias("l")).collect():
        assert (r.a, r.l) == cases[r.t], r.t


def test_mixed_dates(spark):
    cases = {
        "2025-03-04": dt.datetime(2025, 3, 4), "2025-03-04 13:22": dt.datetime(2025, 3, 4, 13, 22),
        "03/04/2025": dt.datetime(2025, 3, 4), "25/12/2025": dt.datetime(2025, 12, 25), "4-mar-2025": dt.datetime(2025, 3, 4),
        "4-MAY-2025": dt.datetime(2025, 5, 4), "4-ene-2025": None, "31/02/2025": None, "": None, "n.d.": None,
        " 2025-03-04 ": dt.datetime(2025, 3, 4),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    for r in df.select("t", parse_mixed_date(F.col("t")).alias("d")).collect():
        assert r.d == cases[r.t], r.t


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 5, 10),), (dt.datetime(2025, 12, 31),)], "d timestamp_ntz")
    got = df.select(*[period_label(F.col("d"), g).alias(g) for g in "DWMQY"]).collect()
    assert tuple(got[0]) == ("2025-01-05", "2024-12-30/2025-01-05", "2025-01", "2025Q1", "2025")
    assert got[1].W == "2025-12-29/2026-01-04"


def test_pct_and_amounts(spark):
    df = spark.createDataFrame([(1.0, 3.0), (5.0, 0.0), (2.5e9, 1.0), (1234.0, 1.0), (12.345, 1.0), (999.5, 1.0)], "p double, t double")
    got = df.select(pct(F.col("p"), F.col("t")).alias("s"), format_amount(F.col("p")).alias("f")).collect()
    assert got[0].s == 33.33 and got[1].s == 0.0
    assert [r.f for r in got[2:]] == ["2.50B", "1.23K", "12.35", "999.50"]


def test_pct_multiplies_before_it_divides(spark):
    row = spark.range(1).select(pct(F.lit(23), F.lit(160)).alias("p")).first()
    assert row.p == 14.38
