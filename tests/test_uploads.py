"""Uploaded files from bytes to typed tables, on small made-up files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sondeo.plans import revenue, uploads

FILES = {
    "sales.csv": "Región,Total,Fecha\nNorte,10,2025-01-02\nSur,20,2025-01-03\nSur,,2025-01-04\n",
    "more.csv": "REGION;total;???\nA;uno;1\nB;dos;2\nC;tres;3\n",
    "single.csv": "Total\n5\n",
    "notes.txt": "Total\nnothing else\n",
}


def test_fields_recur_across_files(spark):
    rows = [(k, name, bytearray(text.encode())) for k, (name, text) in enumerate(FILES.items())]
    source = spark.createDataFrame(rows, "file_id long, file_name string, content binary")
    found = {r.campo: tuple(r)[1:] for r in uploads.catalogue_fields(uploads.analyse_uploads_parts(spark, "", source)).collect()}
    assert found == {
        "region": (2, 2, ["REGION", "Región"], 6, ["booleano: 1 columna", "categórica: 1 columna"], True),
        "total": (2, 2, ["Total", "total"], 5, ["categórica: 1 columna", "numérica: 1 columna"], True),
        "fecha": (1, 1, ["Fecha"], 3, ["fecha: 1 columna"], False),
        "field": (1, 1, ["???"], 3, ["numérica: 1 columna"], False),
    }


def test_catalogue_holds_every_dataset_column(spark, data_dir):
    report = uploads.upload_analysis(spark, f"{data_dir}/sf0.001").where("mode = 'dataset'").agg(F.sum("columns_count")).first()[0]
    assert uploads.field_catalog(spark, f"{data_dir}/sf0.001").agg(F.sum("columnas")).first()[0] == report


def test_revenue_merges_into_an_existing_table(spark, tmp_path):
    columns = "record_id long, ingresos double, margen_bruto double, riesgo_churn double, cargado_en timestamp"
    day = lambda d: dt.datetime(2025, 1, d)
    loads = [[(1, 5.0, 1.0, 0.1, day(1)), (2, 7.0, float("nan"), 0.1, day(1))], [(1, 6.0, 1.0, 0.1, day(2)), (3, 1.0, 1.0, 0.1, day(2))]]
    for k, load in enumerate([*loads, loads[0]]):
        spark.createDataFrame(load, columns).write.parquet(str(tmp_path / f"load{k}" / "revenue_records.parquet"))
        current = revenue.revenue_current_upsert(spark, str(tmp_path / f"load{k}"), str(tmp_path / "current"))
    assert sorted((r.record_id, r.ingresos, r.margen_bruto) for r in current.collect()) == [(1, 6.0, 1.0), (2, 7.0, None), (3, 1.0, 1.0)]
