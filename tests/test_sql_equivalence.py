"""Queries against the SQL that states them, run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from sondeo.plans import questions, revenue

CASES = [
    (revenue.group_sum_share, revenue.GROUP_SUM_SHARE_SQL, ["producto"]),
    (revenue.value_counts, revenue.VALUE_COUNTS_SQL, ["estado"]),
    (revenue.ranking_desc, revenue.RANKING_DESC_SQL, ["posicion"]),
    (revenue.ranking_asc, revenue.RANKING_ASC_SQL, ["posicion"]),
    (revenue.account_revenue_profile, revenue.ACCOUNT_REVENUE_PROFILE_SQL, ["cliente"]),
    (revenue.kpi_metric, revenue.KPI_METRIC_SQL, []),
    (revenue.distribution_stats, revenue.DISTRIBUTION_STATS_SQL, []),
    (revenue.scatter_relation, revenue.SCATTER_RELATION_SQL, []),
    (revenue.period_labels, revenue.PERIOD_LABELS_SQL, ["record_id", "fecha"]),
    (revenue.trend_by_period, revenue.TREND_BY_PERIOD_SQL, ["periodo"]),
    (revenue.owner_drop_drivers, revenue.OWNER_DROP_DRIVERS_SQL, ["responsable_cuenta"]),
    (questions.question_activity_daily, questions.QUESTION_ACTIVITY_DAILY_SQL, ["dia"]),
]


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(float(a)) and math.isnan(float(b)):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in ("revenue_records", "questions", "ticket_rows", "uploads", "sheet_cells"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_sql(spark, data_dir, scale, query, sql, keys):
    tables_dir = os.path.join(data_dir, scale)
    df = query(spark, tables_dir)
    got = [r.asDict() for r in df.collect()]
    cols, rows = duck(tables_dir, sql)
    want = [dict(zip(cols, r)) for r in rows]
    assert list(df.columns) == cols
    assert len(got) == len(want)
    sort_key = (lambda r: tuple(r[k] if isinstance(r[k], int) else str(r[k]) for k in keys)) if keys else (lambda r: 0)
    for g, w in zip(sorted(got, key=sort_key), sorted(want, key=sort_key)):
        for c in cols:
            assert close(g[c], w[c]), (c, g, w)
