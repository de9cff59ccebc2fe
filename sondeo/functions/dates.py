"""Date Column expressions: period labels and mixed-format date reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRANULARITIES = ("D", "W", "M", "Q", "Y")


def day_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def week_label(ts: Column) -> Column:
    """Monday and Sunday of the ISO week, joined by '/'."""
    monday = F.to_date(F.date_trunc("week", ts))
    return F.concat(F.date_format(monday, "yyyy-MM-dd"), F.lit("/"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"))


def month_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def quarter_label(ts: Column) -> Column:
    return F.concat(F.date_format(ts, "yyyy"), F.lit("Q"), F.quarter(ts).cast("string"))


def year_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy")


_LABELS = {"D": day_label, "W": week_label, "M": month_label, "Q": quarter_label, "Y": year_label}


def period_label(ts: Column, granularity: str | Column) -> Column:
    """Period label of a timestamp at a fixed granularity (D/W/M/Q/Y) or at a
    granularity held in a column (resolved per row)."""
    if isinstance(granularity, str):
        return _LABELS[granularity](ts)
    expr = None
    for code, fn in _LABELS.items():
        expr = (F.when(granularity == code, fn(ts)) if expr is None else expr.when(granularity == code, fn(ts)))
    return expr


def auto_granularity(span_days: Column) -> Column:
    """Granularity chosen from a span in whole days: D up to 45, M up to 370, else Q."""
    return F.when(span_days <= 45, F.lit("D")).when(span_days <= 370, F.lit("M")).otherwise(F.lit("Q"))


def whole_days(start: Column, end: Column) -> Column:
    """Whole days between two timestamps (floored, like a time delta's days)."""
    return F.floor((F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / F.lit(86_400_000_000)).cast("long")


_ISO = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{2}(:\d{2})?)?$"
_SLASH = r"^\d{1,2}/\d{1,2}/\d{4}$"
_MONTH_FIRST = r"^(0?[1-9]|1[0-2])/"
_MON = r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"


def parse_mixed_date(col: Column) -> Column:
    """Read dates written as 'YYYY-MM-DD[ HH:MM[:SS]]', 'a/b/YYYY' (month
    first when a <= 12, else day first) or 'D-Mon-YYYY' with an English month
    abbreviation in any case. Anything else, impossible dates included, is null."""
    s = F.trim(col)

    def ts(fmt: str, value: Column = s) -> Column:
        return F.try_to_timestamp(value, F.lit(fmt))

    iso = F.coalesce(ts("yyyy-M-d H:m:s"), ts("yyyy-M-d H:m"), ts("yyyy-M-d"))
    slash = F.when(s.rlike(_MONTH_FIRST), ts("M/d/yyyy")).otherwise(ts("d/M/yyyy"))
    mon = ts("d-MMM-yyyy", F.initcap(F.lower(s)))
    out = F.when(s.rlike(_ISO), iso).when(s.rlike(_SLASH), slash).when(s.rlike(_MON), mon)
    return out.cast("timestamp_ntz")
