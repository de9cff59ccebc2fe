"""Uploads and workbook grids on hand-built inputs: decoding, CSV
splitting, delimiter votes, JSON re-indenting and header detection."""

from __future__ import annotations

import gzip
import json

from pyspark.sql import functions as F
from sondeo.sources import uploads as up
from sondeo.sources.sink import write_json_lines


def test_decode_fallback_and_bom(spark):
    rows = [(1, "a.csv", "x,y\n".encode("utf-8")), (2, "b.csv", "﻿ñ,y\n".encode("utf-8")),
            (3, "c.TXT", "año".encode("latin-1")), (4, "d.md", b"")]
    df = spark.createDataFrame(rows, "file_id long, file_name string, content binary")
    got = {r.file_id: r for r in up.decode_uploads(df).collect()}
    assert (got[1].encoding, got[1].utf_8_bom, got[1].text) == ("utf-8", False, "x,y\n")
    assert (got[2].encoding, got[2].utf_8_bom, got[2].text) == ("utf-8", True, "ñ,y\n")
    assert (got[3].encoding, got[3].text, got[3].kind) == ("latin-1", "año", "txt")
    assert got[4].text == ""


def fields_of(spark, text, delimiter):
    df = spark.createDataFrame([(1, text, delimiter)], "file_id long, text string, delimiter string")
    rows = up.csv_fields(df).orderBy("record", "col_no").collect()
    out: dict[int, list] = {}
    for r in rows:
        out.setdefault(r.record, []).append(r.value)
    return [out[k] for k in sorted(out)]


def test_csv_quotes_crlf_and_empty_lines(spark):
    # made-up CSV text with quoted delimiters, doubled quotes, a quoted line break and blank lines
    text = 'a,b,c\r\n"1,5","say ""hi""",x\r\n\r\n2,"multi\nline",\n3,,z'
    assert fields_of(spark, text, ",") == [["a", "b", "c"], ["1,5", 'say "hi"', "x"], ["2", "multi\nline", ""], ["3", "", "z"]]
    assert fields_of(spark, "x|y\n1|2\n", "|") == [["x", "y"], ["1", "2"]]
    assert fields_of(spark, "x\ty\n1\t2", "\t") == [["x", "y"], ["1", "2"]]
    assert fields_of(spark, "only one column\nsecond line\n", None) == [["only one column"], ["second line"]]


def test_csv_keeps_every_character_around_quotes(spark):
    # made-up records with quotes out of place
    assert fields_of(spark, '5" pipe,3\n"abc"def,4\n', ",") == [['5" pipe', "3"], ["abcdef", "4"]]
    assert fields_of(spark, 'a,"say ""hi"", ok" x,b\n', ",") == [["a", 'say "hi", ok x', "b"]]
    assert fields_of(spark, 'a,b\n1,"never closed, 2\n3,4', ",") == [["a", "b"], ["1", "never closed, 2\n3,4"]]
    assert fields_of(spark, 'x""y|""|"|"\n', "|") == [['x""y', "", "|"]]


def test_json_nested_too_deeply_stays_as_it_is():
    deep = "[" * 200_000 + "]" * 200_000
    assert up.reindent_json(deep) == (False, deep)


def test_delimiter_votes(spark):
    texts = [(1, "a;b;c\n1;2,5;3\n4;5;6\n"), (2, 'a,b\n"x;y",1\n"z;w",2\n'), (3, "just text\nmore text"),
             (4, "a|b\n1|2\n3|4|5\n6|7\n8|9\n"), (5, "")]
    df = spark.createDataFrame(texts, "file_id long, text string")
    got = {r.file_id: r.delimiter for r in up.delimiter_per_file(df).collect()}
    assert got == {1: ";", 2: ",", 3: None, 4: "|", 5: None}


def test_json_reindent_keeps_order_and_numbers():
    ok, text = up.reindent_json('{"b": 1.50, "a": [1, {"ñ": null}], "e": {}, "l": []}')
    assert ok
    assert text == '{\n  "b": 1.50,\n  "a": [\n    1,\n    {\n      "ñ": null\n    }\n  ],\n  "e": {},\n  "l": []\n}'
    assert json.loads(text) == {"b": 1.5, "a": [1, {"ñ": None}], "e": {}, "l": []}
    bad = '{"a": [1, 2'
    assert up.reindent_json(bad) == (False, bad)


def test_document_lines(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n\n d \n",), ("",), ("a\x0cb\u2028c",)], "t string")
    got = [r.l for r in df.select(up.split_lines(F.col("t")).alias("l")).collect()]
    assert got == [["a", "b", "c", "", " d "], [], ["a\x0cb\u2028c"]]


def grid_rows():
    # made-up workbook: title lines, a header at row 3, a repeated header inside the body,
    # and an auxiliary sheet with two text columns
    rows = [(1, "Datos", 0, ["Reporte de soporte"]), (1, "Datos", 1, []), (1, "Datos", 2, ["Generado", None, "hoy"]),
            (1, "Datos", 3, ["Ticket", "Fecha", "Cliente", "Horas", "NPS"])]
    clients = ["Acme", "Beta", "Gamma", "Delta", "Omega", "Sigma"]
    for i in range(24):
        rows.append((1, "Datos", 4 + i, [f"T-{i:03d}", f"2025-01-{i + 1:02d}", clients[i % 6], f"{1 + i % 5}.5", str(i % 10)]))
    rows.append((1, "Datos", 28, ["Ticket", "Fecha", "Cliente", "Horas", "NPS"]))
    rows.append((1, "Datos", 29, ["T-999", "2025-02-01", "Acme", "2", "7"]))
    rows.append((1, "Datos", 29, ["T-999", "2025-02-01", "Acme", "2", "7"]))
    for i, (a, b) in enumerate([("Campo", "Significado"), ("NPS", "satisfaccion"), ("Horas", "tiempo"), ("Cliente", "cuenta"),
                                ("Fecha", "apertura"), ("Ticket", "codigo")]):
        rows.append((1, "Notas", i, [a, b]))
    rows.append((1, "Vacia", 0, [None, "  "]))
    return rows


def test_json_lines_are_written_compressed(spark, tmp_path):
    rows = spark.createDataFrame([(1, float("nan"), "año"), (2, 1.5, None)], "id long, v double, t string").coalesce(1)
    write_json_lines(rows, str(tmp_path / "out"))
    files = list((tmp_path / "out").glob("part-*"))
    assert [f.suffix for f in files] == [".gz"]
    assert gzip.decompress(files[0].read_bytes()).decode().splitlines() == ['{"id":1,"v":null,"t":"año"}', '{"id":2,"v":1.5,"t":null}']


def test_texts_are_split_once_to_find_their_delimiter(spark, capsys):
    from sondeo.sources import uploads as up

    texts = spark.createDataFrame([(1, "a;b\n1;2\n"), (2, "")], "file_id long, text string").repartition(2)
    found = up.delimiter_per_file(texts)
    assert {r.file_id: r.delimiter for r in found.collect()} == {1: ";", 2: None}
    capsys.readouterr()
    texts.unionByName(texts)
    found.explain("formatted")
    generate = capsys.readouterr().out.split("\n\n")
    after = [p for p in generate if " Generate" in p.split("\n")[0]]
    assert after and all("split(text" not in p and "text#" not in p for p in after)
