"""Typing of text columns: regional number formats and mixed-format dates.

The decision for each column (is it numeric, which regional reading) is a
single aggregation over all columns at once; the conversion itself is a
projection.  Both stay inside one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_mixed_date
from ..functions.numbers import anglo_reading, has_digit, has_letter, latin_reading
from .profile import is_id_like


def number_format_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: share of values with a digit and with a letter, the
    parse rate of the Latin ('1.234,56') and Anglo ('1,234.56') readings,
    the reading to use (Latin only when strictly better) and whether the
    column converts (not id-like, digits >= 70 %, letters <= 35 %, best rate
    >= 72 %).  Values are the non-null values trimmed; empty strings count."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.trim(F.col(c))
        aggs += [
            F.count(v).alias(f"_n{i}"), F.count_if(has_digit(v)).alias(f"_dg{i}"), F.count_if(has_letter(v)).alias(f"_lt{i}"),
            F.count(latin_reading(v)).alias(f"_la{i}"), F.count(anglo_reading(v)).alias(f"_an{i}"),
        ]
    wide = df.agg(*aggs)

    def share(x: str, i: int) -> F.Column:
        return F.when(F.col(f"_n{i}") > 0, F.col(f"{x}{i}") / F.col(f"_n{i}")).otherwise(F.lit(0.0))

    rows = [
        F.struct(
            F.lit(c).alias("column_name"), share("_dg", i).alias("digit_share"), share("_lt", i).alias("letter_share"),
            share("_la", i).alias("latin_rate"), share("_an", i).alias("anglo_rate"), F.lit(is_id_like(c)).alias("_id"),
        )
        for i, c in enumerate(columns)
    ]
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    reading = F.when(F.col("latin_rate") > F.col("anglo_rate"), F.lit("latin")).otherwise(F.lit("anglo"))
    converted = F.when(F.col("_id") | (F.col("digit_share") < 0.70) | (F.col("letter_share") > 0.35), F.lit(False)).otherwise(
        F.greatest("latin_rate", "anglo_rate") >= 0.72
    )
    return out.select("column_name", "digit_share", "letter_share", "latin_rate", "anglo_rate", reading.alias("reading"),
                      converted.alias("converted"))


def parse_date_column(df: DataFrame, col: str, out: str, min_rate: float = 0.70) -> DataFrame:
    """Add ``out``: ``col`` read as a mixed-format date, or null on every row
    when fewer than ``min_rate`` of the non-null values parse."""
    parsed = df.withColumn("_ts", parse_mixed_date(F.col(col)))
    rate = parsed.agg((F.count("_ts") / F.greatest(F.count(col), F.lit(1))).alias("_rate"))
    return parsed.crossJoin(F.broadcast(rate)).withColumn(
        out, F.when(F.col("_rate") >= min_rate, F.col("_ts")).cast("timestamp_ntz")
    ).drop("_ts", "_rate")
