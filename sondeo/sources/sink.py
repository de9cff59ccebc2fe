"""Writing answers out: JSON-safe records and report documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import finite_or_null


def json_safe_columns(df: DataFrame, date_format: str = "yyyy-MM-dd") -> list[Column]:
    """Columns ready for JSON: timestamps and dates as day strings, NaN and
    infinities as null, everything else unchanged."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            c = F.date_format(c, date_format)
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = finite_or_null(c)
        out.append(c.alias(f.name))
    return out


def json_lines(df: DataFrame) -> Column:
    """One JSON object per row, keys in column order, nulls written as null."""
    return F.to_json(F.struct(*json_safe_columns(df)), {"ignoreNullFields": "false"})


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write every row as one JSON line (gzipped text files) under ``path``."""
    df.select(json_lines(df).alias("value")).write.mode("errorifexists").text(path, compression="gzip")
