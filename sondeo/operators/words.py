"""Word frequencies of free text (the themes answer)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_text

WORD_PATTERN = "[a-z][a-z0-9_]{2,}"


def words(df: DataFrame, text_col: str, stop_words: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence of the normalised text, stop words removed."""
    keep = keep or []
    w = df.where(F.col(text_col).isNotNull()).select(
        *keep, F.explode(F.regexp_extract_all(normalize_text(F.col(text_col)), F.lit(WORD_PATTERN), 0)).alias("palabra")
    )
    return w.where(~F.col("palabra").isin(stop_words))


def top_words(df: DataFrame, text_col: str, stop_words: list[str], k: int = 15) -> DataFrame:
    """The ``k`` most frequent words (ties by word) with ``posicion``."""
    counts = words(df, text_col, stop_words).groupBy("palabra").agg(F.count(F.lit(1)).alias("frecuencia"))
    order = [F.col("frecuencia").desc(), F.col("palabra")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicion"), "palabra", "frecuencia")


def top_words_by_group(df: DataFrame, group: str, text_col: str, stop_words: list[str], k: int = 15) -> DataFrame:
    """The ``k`` most frequent words of every group; the per-group cut is a
    group limit applied per partition before the shuffle."""
    counts = words(df, text_col, stop_words, [group]).groupBy(group, "palabra").agg(F.count(F.lit(1)).alias("frecuencia"))
    w = Window.partitionBy(group).orderBy(F.col("frecuencia").desc(), F.col("palabra"))
    ranked = counts.withColumn("posicion", F.row_number().over(w)).where(F.col("posicion") <= k)
    return ranked.select(group, F.col("posicion").cast("int").alias("posicion"), "palabra", "frecuencia")
