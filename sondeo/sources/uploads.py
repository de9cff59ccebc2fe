"""Uploaded files held as bytes in a table: decoding, CSV splitting, JSON
re-indenting and document lines.

Everything but the JSON re-indenting is built from Spark SQL functions:
CSV records and fields come from one tokenising regular expression applied
per file (quoted fields may hold delimiters, doubled quotes and line breaks),
then ``posexplode`` into long form.  A file is one row, so files spread over
the cluster like any other rows; no file is ever split across tasks, and no
task holds more than the files of its partition.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import WS_CLASS

DELIMITERS = [",", ";", "\t", "|"]
BOM = "\ufeff"
LINE_BREAK = "\\r\\n|\\n|\\r"


def file_kind(name: Column) -> Column:
    """Lower-cased extension of a file name ('' without one)."""
    return F.lower(F.regexp_extract(name, r"\.([^./\\]+)$", 1))


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """file_id, kind, encoding, utf_8_bom, text: UTF-8 when the bytes are
    valid UTF-8, else Latin-1 (which decodes any bytes); one leading
    byte-order mark is removed."""
    valid = F.is_valid_utf8(F.col("content"))
    raw = F.when(valid, F.decode(F.col("content"), "UTF-8")).otherwise(F.decode(F.col("content"), "ISO-8859-1"))
    return (
        uploads.select("file_id", "file_name", file_kind(F.col("file_name")).alias("kind"),
                       F.when(valid, F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"), raw.alias("_raw"))
        .withColumn("utf_8_bom", (F.col("encoding") == "utf-8") & F.col("_raw").startswith(BOM))
        .withColumn("text", F.when(F.col("utf_8_bom"), F.expr("substring(_raw, 2)")).otherwise(F.col("_raw")))
        .drop("_raw")
    )


def delimiter_per_file(texts: DataFrame, sample_lines: int = 20, agreement: float = 0.8) -> DataFrame:
    """file_id, delimiter: the field delimiter of each CSV text among ',',
    ';', tab and '|'.

    On the first ``sample_lines`` non-empty lines, a candidate qualifies when
    its count outside double quotes is the same non-zero number on at least
    ``agreement`` of the lines; the first qualifying candidate wins, else the
    one with the greatest total count, else null when none occurs.  The
    sample lines are exploded to rows and the votes are grouped aggregates;
    a text is split once, not once for each of its lines.
    """
    sample = F.slice(F.filter(F.split(F.col("text"), "\\r?\\n"), lambda l: F.trim(l) != ""), 1, sample_lines)
    sampled = texts.select("file_id", sample.alias("_sample"))
    lines = sampled.select("file_id", F.size("_sample").alias("_n"), F.explode("_sample").alias("_line"))
    bare = F.regexp_replace(F.col("_line"), '"[^"]*"', "")
    counts = lines.select("file_id", "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("d"), (F.char_length(bare) - F.char_length(F.replace(bare, F.lit(d), F.lit("")))).alias("c"))
        for i, d in enumerate(DELIMITERS)
    ])).alias("v")).select("file_id", "_n", "v.d", "v.c")
    votes = counts.groupBy("file_id", "_n", "d", "c").agg(F.count(F.lit(1)).alias("_k"))
    per = votes.groupBy("file_id", "d").agg(
        F.max(F.when((F.col("c") > 0) & (F.col("_k") >= F.col("_n") * agreement), F.lit(1)).otherwise(F.lit(0))).alias("_ok"),
        F.sum(F.col("c") * F.col("_k")).alias("_total"),
    )
    best = per.groupBy("file_id").agg(
        F.min(F.when(F.col("_ok") == 1, F.col("d"))).alias("_first"),
        F.max_by("d", F.struct(F.col("_total"), -F.col("d"))).alias("_most"), F.max("_total").alias("_top"),
    )
    pick = F.coalesce(F.col("_first"), F.when(F.col("_top") > 0, F.col("_most")))
    names = F.array(*[F.lit(d) for d in DELIMITERS])
    return texts.select("file_id").join(best, "file_id", "left").select(
        "file_id", F.when(pick.isNotNull(), F.element_at(names, (pick + 1).cast("int"))).alias("delimiter"))


# A quote opens a quoted field only at the field's start.
QUOTED = '"[^"]*+(?:""[^"]*+)*+'


def _token_pattern(delimiter: str | None) -> str:
    """One CSV field with its terminator, the delimiter or a line break.

    Text after a closing quote belongs to the field, a quote inside a bare
    field is ordinary text, and a quote that is never closed takes the rest of
    the text.  Loops are possessive, so long fields cost linear time.
    """
    stop = {None: "", "\t": "\\t", "|": "\\|"}.get(delimiter, delimiter)
    rest = "[^" + stop + "\\r\\n]*+(?:\\r(?!\\n)[^" + stop + "\\r\\n]*+)*+"
    end = "(?:" + (stop + "|" if stop else "") + "\\r?\\n)"
    return '(?:(?!")' + rest + "|" + QUOTED + '"' + rest + ")" + end + "|" + QUOTED + "\\z"


TOKEN_PATTERNS = {d: _token_pattern(d) for d in DELIMITERS}
NO_DELIMITER_PATTERN = _token_pattern(None)


def csv_fields(decoded: DataFrame) -> DataFrame:
    """Long form of CSV texts: file_id, record (0-based, empty lines skipped),
    col_no (1-based) and value (quotes removed, '""' as '"', '' for empty).

    ``decoded`` has file_id, text and delimiter (null: one field per line).
    One regular-expression pass per file cuts the text into field tokens
    (field + terminator, the pattern chosen per file as a column); the
    tokens are then exploded and decoded with plain string functions.
    """
    text = F.when(F.col("text").rlike("\\n$"), F.col("text")).otherwise(F.concat(F.col("text"), F.lit("\n")))
    patterns = F.create_map(*[F.lit(x) for kv in TOKEN_PATTERNS.items() for x in kv])
    pattern = F.coalesce(patterns[F.col("delimiter")], F.lit(NO_DELIMITER_PATTERN))
    tokens = decoded.select("file_id", F.regexp_extract_all(text, pattern, 0).alias("tok"))
    fields = tokens.select("file_id", F.posexplode("tok").alias("pos", "t"))
    is_end = F.col("t").endswith("\n")
    body = F.when(is_end, F.regexp_replace(F.col("t"), "\\r?\\n$", "")).otherwise(F.expr("substring(t, 1, char_length(t) - 1)"))
    fields = fields.select("file_id", "pos", is_end.alias("_end"), body.alias("_f"))
    inside = F.regexp_extract("_f", "^(" + QUOTED + ")", 1)
    after = F.expr("substring(_f, char_length(_in) + 2)")
    fields = fields.withColumn("_in", F.when(F.col("_f").startswith('"'), inside))
    value = F.when(F.col("_in").isNotNull(), F.concat(
        F.replace(F.expr("substring(_in, 2)"), F.lit('""'), F.lit('"')), after)).otherwise(F.col("_f"))
    fields = fields.select("file_id", "pos", "_end", value.alias("value"))
    w = Window.partitionBy("file_id").orderBy("pos")
    fields = fields.withColumn("_rec", F.coalesce(F.sum(F.col("_end").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    fields = fields.withColumn("col_no", F.row_number().over(Window.partitionBy("file_id", "_rec").orderBy("pos")))
    width = fields.groupBy("file_id", "_rec").agg(F.count(F.lit(1)).alias("_w"), F.max(F.char_length("value")).alias("_len"))
    nonempty = width.where(~((F.col("_w") == 1) & (F.col("_len") == 0)))
    nonempty = nonempty.withColumn("record", F.row_number().over(Window.partitionBy("file_id").orderBy("_rec")) - 1)
    return fields.join(nonempty.select("file_id", "_rec", "record"), ["file_id", "_rec"]).select(
        "file_id", F.col("record").cast("long").alias("record"), F.col("col_no").cast("int").alias("col_no"), "value")


def csv_cells(fields: DataFrame) -> DataFrame:
    """Header names joined to the data cells: file_id, row_no (1-based after
    the header), col_no, header (null past the header's end), value (empty
    field as null)."""
    header = fields.where(F.col("record") == 0).select("file_id", "col_no", F.col("value").alias("header"))
    body = fields.where(F.col("record") > 0)
    return body.join(header, ["file_id", "col_no"], "left").select(
        "file_id", F.col("record").alias("row_no"), "col_no", "header", F.when(F.col("value") != "", F.col("value")).alias("value"))


def split_lines(text: Column) -> Column:
    """Lines of a text, split on LF, CRLF or CR; a final line break does not
    open an empty last line."""
    body = F.regexp_replace(text, "(" + LINE_BREAK + ")$", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, "^" + WS_CLASS + "+|" + WS_CLASS + "+$", "")


# ------------------------------------------------------------------ JSON

class _Number(str):
    """A JSON number kept as written in the source."""


def _emit(value, indent: int) -> str:
    pad = "  " * (indent + 1)
    end = "  " * indent
    if isinstance(value, dict):
        if not value:
            return "{}"
        items = [pad + json.dumps(k, ensure_ascii=False) + ": " + _emit(v, indent + 1) for k, v in value.items()]
        return "{\n" + ",\n".join(items) + "\n" + end + "}"
    if isinstance(value, list):
        if not value:
            return "[]"
        return "[\n" + ",\n".join(pad + _emit(v, indent + 1) for v in value) + "\n" + end + "]"
    if isinstance(value, _Number):
        return str(value)
    return json.dumps(value, ensure_ascii=False)


def reindent_json(text: str | None) -> tuple[bool, str | None]:
    """(valid, text): the JSON value re-written with 2-space indentation,
    key order and number spelling kept; the text unchanged when invalid."""
    if text is None:
        return False, None
    try:
        value = json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_Number, object_pairs_hook=dict)
        return True, _emit(value, 0)
    except (ValueError, RecursionError):  # nested too deeply to read counts as invalid
        return False, text


@F.pandas_udf(T.StructType([T.StructField("valid", T.BooleanType()), T.StructField("text", T.StringType())]))
def reindent_json_udf(texts: pd.Series) -> pd.DataFrame:
    out = [reindent_json(t) for t in texts]
    return pd.DataFrame({"valid": [o[0] for o in out], "text": [o[1] for o in out]})


# The JSON helper runs in Python workers; ship this module with the task so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
