"""Texts grouped into themes by the words they share."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .words import WORD_PATTERN

FEATURES = 1 << 14


def themes(texts: DataFrame, stop_words: list[str], fewest: int = 10, most: int = 20) -> DataFrame:
    """Add ``theme`` to ``texts(text, lines)``, which hold each text once, in normal form.

    A text is the set of its words without stop words, as a vector of length
    1, so that the distance of two texts falls with the share of words they
    have in common.  k-means puts them into ``fewest`` to ``most`` themes,
    numbered from 1 by their sum of lines; fewer texts than ``fewest`` are a
    theme each.  Up to ``most`` different word sets need no clustering.
    Words are hashed, so memory does not grow with the texts.
    """
    found = F.array_distinct(F.array_except(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), F.array(*map(F.lit, stop_words))))
    texts = materialize(texts.select("text", "lines", F.sort_array(found).alias("words")))
    count = texts.select("words").distinct().count()
    if count > most:
        steps = [HashingTF(inputCol="words", outputCol="set", numFeatures=FEATURES, binary=True),
                 Normalizer(inputCol="set", outputCol="direction"),
                 KMeans(featuresCol="direction", predictionCol="cluster", k=min(most, max(fewest, count // 4)), seed=7, maxIter=30)]
        grouped = materialize(Pipeline(stages=steps).fit(texts).transform(texts).select("text", "lines", F.col("cluster").cast("string").alias("group")))
    else:
        grouped = _at_least(texts.select("text", "lines", F.array_join("words", " ").alias("group")), fewest)
    sizes = grouped.groupBy("group").agg(F.sum("lines").alias("size"), F.min("text").alias("first"))
    numbered = sizes.select("group", F.row_number().over(Window.orderBy(F.desc("size"), "first")).alias("theme"))  # at most ``most`` rows
    return grouped.join(F.broadcast(numbered), "group").select("text", "lines", "theme")


def _at_least(grouped: DataFrame, fewest: int) -> DataFrame:
    """Where equal word sets leave fewer groups than wanted, give single texts a group of their own."""
    lacking = fewest - grouped.select("group").distinct().count()
    if lacking <= 0:
        return grouped
    heads = grouped.groupBy("group").agg(F.min("text").alias("text"))
    alone = materialize(grouped.join(heads, ["group", "text"], "left_anti").orderBy("text").limit(lacking).select("text", F.lit(True).alias("alone")))
    return grouped.join(F.broadcast(alone), "text", "left").select(
        "text", "lines", F.when(F.col("alone"), F.concat(F.lit("="), "text")).otherwise(F.col("group")).alias("group"))
