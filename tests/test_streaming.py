"""The current-state upsert on hand-built revenue lines: latest load wins,
NaN becomes null, and merging again changes nothing."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from sondeo.sources.tables import shared_dir
from sondeo.streaming import upsert

NAN = float("nan")
SCHEMA = "record_id long, ingresos double, margen_bruto double, riesgo_churn double, estado string, cargado_en timestamp_ntz"


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_latest_wins_and_is_idempotent(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [
        (1, 10.0, 5.0, NAN, "Activo", t0), (1, 12.0, 6.0, 1.0, "Perdido", t1),    # restated later
        (2, NAN, 1.0, 2.0, "Activo", t0), (2, NAN, 1.0, 2.0, "Activo", t0),       # exact repeat
        (3, None, 1.0, 1.0, "A", t1), (3, 7.0, 1.0, 1.0, "B", t1),                 # same load time: greater ingresos
    ]
    table = f"{shared_dir(spark)}/upsert-test-{uuid.uuid4().hex}"
    first = {r.record_id: r for r in upsert.merge(spark, lines(spark, rows), table).collect()}
    assert first[1].estado == "Perdido" and first[1].ingresos == 12.0
    assert first[2].ingresos is None and len(first) == 3
    assert first[3].estado == "B"
    again = sorted(tuple(r) for r in upsert.merge(spark, lines(spark, rows), table).collect())
    assert again == sorted(tuple(r) for r in first.values())
    assert upsert.current(spark, table).count() == 3


def test_only_needed_columns_are_shuffled(spark, capsys):
    rows = lines(spark, [(1, 10.0, 5.0, 1.0, "Activo", dt.datetime(2025, 1, 1))])
    upsert.latest_per_key(rows).select("margen_bruto").explain("formatted")
    shuffles = [part for part in capsys.readouterr().out.split("\n\n") if re.match(r"\(\d+\) Exchange", part.strip())]
    assert len(shuffles) == 1
    assert set(re.findall(r"(\w+)#", shuffles[0].split("Arguments")[0])) == {"record_id", "ingresos", "margen_bruto", "cargado_en", "_hash"}
