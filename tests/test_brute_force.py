"""Queries on the smallest tables against plain-Python brute force."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from normal_form import normal_form
from sondeo.plans import revenue as R
from sondeo.plans import tickets as Tk
from sondeo.plans import uploads as U


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_word_frequency(spark, tables):
    df = pd.read_parquet(f"{tables}/revenue_records.parquet")
    stop, counts = set(R.STOP_WORDS), {}
    for c in df.comentarios.dropna():
        for w in re.findall(r"[a-z][a-z0-9_]{2,}", normal_form(c)):
            if w not in stop:
                counts[w] = counts.get(w, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
    assert [(r.palabra, r.frecuencia) for r in R.word_frequency(spark, tables).collect()] == want


def test_column_profile_counts(spark, tables):
    df = pd.read_parquet(f"{tables}/revenue_records.parquet")
    got = {r.name: r for r in R.column_profile(spark, tables).collect()}
    for c in df.columns:
        s = df[c]
        if s.dtype == float:
            s = s.where(~np.isnan(s))
        assert (got[c].n_unique, got[c].missing) == (s.nunique(), s.isna().sum()), c
        if got[c].semantic_type == "numerica":
            assert math.isclose(got[c].median, float(s.median()))


def test_risk_scores(spark, tables):
    x = pd.read_parquet(f"{tables}/revenue_records.parquet")

    def scaled(s):
        s = s.astype(float)
        mn, mx = s.min(), s.max()
        return pd.Series(0.0, index=s.index) if pd.isna(mx) or mx == mn else (s - mn) / (mx - mn)

    days = (x.fecha.max() - x.fecha).dt.days
    risk = x.riesgo_churn.where(~np.isnan(x.riesgo_churn))
    score = (30 * scaled(x.tickets_soporte).fillna(0) + 30 * (1 - scaled(x.nps).fillna(0)) + 75 * scaled(risk).fillna(0)
             + 25 * scaled(days).fillna(0)).clip(0, 100)
    want = score.groupby(x.cliente.fillna("<null>")).mean()
    got = {("<null>" if r.cliente is None else r.cliente): r.puntaje_riesgo for r in R.risk_by_account(spark, tables).collect()}
    assert len(got) == len(want)
    for k, v in want.items():
        assert abs(round(v, 1) - got[k]) <= 0.051, k


def test_csv_cells_equal_python_csv(spark, tables):
    up = pd.read_parquet(f"{tables}/uploads.parquet")
    delim = {r.file_id: r.delimiter for r in U.csv_delimiter(spark, tables).collect()}
    cells: dict = {}
    for r in U.csv_cells(spark, tables).collect():
        cells.setdefault(r.file_id, {})[(r.row_no, r.col_no)] = (r.header, r.value)
    for row in up.itertuples():
        if not row.file_name.lower().endswith(".csv"):
            continue
        raw = bytes(row.content)
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = raw.decode("latin-1")
        text = text[1:] if text.startswith("﻿") else text
        recs = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delim[row.file_id] or "\x00") if r]
        want = {}
        for i, rec in enumerate(recs[1:], start=1):
            for j, v in enumerate(rec, start=1):
                want[(i, j)] = (recs[0][j - 1] if j <= len(recs[0]) else None, v or None)
        assert cells.get(row.file_id, {}) == want, row.file_name


MONTHS = {m: i + 1 for i, m in enumerate("jan feb mar apr may jun jul aug sep oct nov dec".split())}


def read_date(s):
    if s is None:
        return None
    s = s.strip()
    try:
        m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?", s)
        if m:
            y, mo, d, h, mi, se = m.groups()
            return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0))
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
        if m:
            a, b, y = map(int, m.groups())
            return dt.datetime(y, a, b) if a <= 12 else dt.datetime(y, b, a)
        m = re.fullmatch(r"(\d{1,2})-([A-Za-z]{3})-(\d{4})", s)
        if m and m.group(2).lower() in MONTHS:
            return dt.datetime(int(m.group(3)), MONTHS[m.group(2).lower()], int(m.group(1)))
    except ValueError:
        return None
    return None


def read_number(s):
    if s is None:
        return None
    t = re.sub(r"[^0-9,.\-]", "", s.strip()).replace(",", "")
    return float(t) if re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def test_ticket_typing(spark, tables):
    t = pd.read_parquet(f"{tables}/ticket_rows.parquet")
    dates = {r.row_id: read_date(r.fecha) for r in t.itertuples()}
    rate = sum(v is not None for v in dates.values()) / max(1, t.fecha.notna().sum())
    got = {r.row_id: r for r in Tk.typed_tickets(spark, tables).collect()}
    for r in t.itertuples():
        assert got[r.row_id].fecha == (dates[r.row_id] if rate >= 0.7 else None)
        for c in ("horas", "costo", "nps"):
            assert getattr(got[r.row_id], c) == read_number(getattr(r, c)), (r.row_id, c)
