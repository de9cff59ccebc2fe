"""Text functions as Spark Column expressions.

Every function here maps Column -> Column and uses only built-in Spark SQL
functions, so it runs inside whole-stage codegen on the executors.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.split()`` / ``re`` ``\s`` understand it
# (ASCII controls, the file/group/record/unit separators, NBSP and the
# Unicode space separators).
WS_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
WS_RUN = WS_CLASS + "+"

# Letters counted as "letters" by the profile and the header scorer.
LETTER_CLASS = "[A-Za-zÁÉÍÓÚáéíóúÑñ]"


def _fold_tables() -> tuple[str, str, list[tuple[str, str]]]:
    """Derive the accent/compatibility folding from Unicode data.

    For every code point of the Latin, symbol, letter-like, presentation
    and full-width blocks this computes what ``lower -> NFKD -> drop
    combining marks -> [^a-z0-9] to space`` gives, the normal form used by
    every text rule.  One-character results go into a ``translate`` table,
    longer ones into a short list of replacements.
    """
    src: list[str] = []
    dst: list[str] = []
    deletes: list[str] = []
    multi: list[tuple[str, str]] = []
    blocks = (
        list(range(0x80, 0x3400))
        + list(range(0xFB00, 0xFB50))
        + list(range(0xFE30, 0xFFF0))
        + list(range(0x1D400, 0x1D800))
    )
    for cp in blocks:
        ch = chr(cp)
        low = ch.lower()
        if len(low) != 1:
            continue
        dec = "".join(c for c in unicodedata.normalize("NFKD", low) if not unicodedata.combining(c))
        if dec == low:
            continue
        if dec == "":
            deletes.append(low)
            continue
        simple = re.sub("[^a-z0-9]+", " ", dec)
        if len(simple) == 1:
            src.append(low)
            dst.append(simple)
        else:
            multi.append((low, simple))
    # translate(): characters of ``src`` past the end of ``dst`` are deleted
    return "".join(src) + "".join(deletes), "".join(dst), multi


_FOLD_SRC, _FOLD_DST, _FOLD_MULTI = _fold_tables()
_MULTI_CHARS = "".join(a for a, _ in _FOLD_MULTI)


_FOLDED = {ord(c): _FOLD_DST[k] if k < len(_FOLD_DST) else "" for k, c in enumerate(_FOLD_SRC)} | {ord(a): b for a, b in _FOLD_MULTI}


def normal_name(name: object) -> str:
    """``normalize_text`` for one name on the driver, such as a column's."""
    return " ".join(re.findall("[a-z0-9]+", str(name or "").lower().translate(_FOLDED)))


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


_MULTI_MAP_SQL = "map(" + ", ".join(_sql_str(a) + ", " + _sql_str(b) for a, b in _FOLD_MULTI) + ")"


def fold_accents(col: Column) -> Column:
    """Compatibility-decompose and drop combining marks (lower-case input).

    ASCII text, which takes one byte a character, stays as it is.  Elsewhere,
    one-character foldings run through ``translate``, once; the rare characters
    that expand to several (ligatures, fractions, ...) are looked up per
    character, only on values that contain one (found with a second
    ``translate`` that deletes them, a hash lookup per character).
    """
    lookup = F.expr(_MULTI_MAP_SQL)

    def expand(single: Column) -> Column:
        has_multi = F.char_length(F.translate(single, _MULTI_CHARS, "")) < F.char_length(single)
        return F.when(has_multi, F.array_join(F.transform(F.split(single, ""), lambda ch: F.coalesce(lookup[ch], ch)), "")).otherwise(single)

    folded = F.get(F.transform(F.array(F.translate(col, _FOLD_SRC, _FOLD_DST)), expand), F.lit(0))
    return F.when(F.octet_length(col) == F.char_length(col), col).otherwise(folded)


def normalize_text(col: Column) -> Column:
    """Normal form of free text: lower-case, no accents, only ``a-z0-9`` words.

    Null gives ''.  Equal to lower -> NFKD -> strip combining marks ->
    runs of other characters to one space -> trim.
    """
    low = F.lower(F.coalesce(col.cast("string"), F.lit("")))
    return F.trim(F.regexp_replace(fold_accents(low), "[^a-z0-9]+", " "))


def collapse_spaces(col: Column) -> Column:
    """Every run of white space (line breaks included) made one space, trimmed."""
    return F.trim(F.regexp_replace(col, WS_RUN, " "))


def clip_text(col: Column, n: int = 160) -> Column:
    """Clip for display: collapse white space; longer than ``n`` gives the
    first ``n-1`` characters, right-trimmed, plus '...'. Null stays null."""
    c = collapse_spaces(col)
    return F.when(F.char_length(c) > n, F.concat(F.rtrim(F.substring(c, 1, n - 1)), F.lit("..."))).otherwise(c)


def group_label(col: Column, n: int = 80) -> Column:
    """Grouping label: null becomes 'Sin dato', values clipped as ``clip_text``."""
    return F.when(col.isNull(), F.lit("Sin dato")).otherwise(clip_text(col.cast("string"), n))


def is_blank(col: Column) -> Column:
    """True for null or white-space-only text."""
    return col.isNull() | (F.regexp_replace(col, WS_RUN, "") == "")


def header_token(col: Column) -> Column:
    """Token used to compare a cell with header names: lower, trimmed,
    only ``a-z0-9áéíóúñü`` kept; null gives ''."""
    return F.regexp_replace(F.lower(F.trim(F.coalesce(col, F.lit("")))), "[^a-z0-9áéíóúñü]", "")


def simple_fold(col: Column) -> Column:
    """Lower-case, trim, fold the seven Spanish accented letters and collapse
    white space (the normal form of workbook questions)."""
    low = F.lower(F.trim(col))
    return collapse_spaces(F.translate(low, "áéíóúñü", "aeiounu"))


def contains_any(col: Column, words: list[str]) -> Column:
    """True when ``col`` contains any of ``words`` as a substring."""
    return reduce(lambda a, b: a | b, [F.contains(col, F.lit(w)) for w in words])
