"""Numeric Column expressions: rounding, shares, display formats and the
reading of numbers typed as text in regional formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import LETTER_CLASS

# A plain decimal number: optional leading minus, digits with an optional
# fraction, or a bare fraction.
PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double half-to-even at ``digits`` decimals (rint of the scaled value)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def pct(part: Column, total: Column, digits: int = 2) -> Column:
    """100*part/total rounded half-to-even; 0 when the total is 0 or null."""
    return F.when(F.coalesce(total, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        round_half_even(F.lit(100.0) * part.cast("double") / total.cast("double"), digits)
    )


def clean_double(col: Column) -> Column:
    """Double with NaN made null (the data model has one notion of missing)."""
    c = col.cast("double")
    return F.when(~F.isnan(c), c)


def finite_or_null(col: Column) -> Column:
    """Double with NaN and +-infinity made null."""
    c = col.cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def format_amount(col: Column, digits: int = 2) -> Column:
    """Readable amount: B/M/K suffix above 1e9/1e6/1e3, integers with comma
    thousands, otherwise ``digits`` decimals with comma thousands; null gives
    'sin dato'."""
    a = F.abs(col)
    fmt = "%." + str(digits) + "f"
    return (
        F.when(col.isNull() | F.isnan(col), F.lit("sin dato"))
        .when(a >= 1e9, F.format_string(fmt + "B", col / 1e9))
        .when(a >= 1e6, F.format_string(fmt + "M", col / 1e6))
        .when(a >= 1e3, F.format_string(fmt + "K", col / 1e3))
        .when(a == F.floor(a), F.format_number(col, 0))
        .otherwise(F.format_number(col, digits))
    )


def stripped_number_text(col: Column) -> Column:
    """Keep only the characters a number may be written with: 0-9 , . -"""
    return F.regexp_replace(F.trim(col), "[^0-9,.\\-]", "")


def _plain_decimal(text: Column) -> Column:
    """The number that ``text`` is, or null."""
    return F.regexp_extract(text, PLAIN_DECIMAL, 0).try_cast("double")


def anglo_reading(col: Column) -> Column:
    """Read '1,234.56' style text: thousands ',' removed, '.' decimal."""
    return _plain_decimal(F.translate(stripped_number_text(col), ",", ""))


def latin_reading(col: Column) -> Column:
    """Read '1.234,56' style text: thousands '.' removed, ',' decimal."""
    return _plain_decimal(F.translate(stripped_number_text(col), ",.", "."))


def has_digit(col: Column) -> Column:
    return col.rlike("[0-9]")


def has_letter(col: Column) -> Column:
    return col.rlike(LETTER_CLASS)
