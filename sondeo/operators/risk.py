"""Churn risk per entity from min-max scaled signals and recency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import whole_days
from ..functions.numbers import clean_double, round_half_even
from ..sources.tables import materialize
from .ordering import position


def _scaled(c: str) -> F.Column:
    """Min-max scaling against the broadcast extremes ``_mn_c``/``_mx_c``;
    a constant or empty column gives 0."""
    v = F.col(c)
    mn, mx = F.col(f"_mn_{c}"), F.col(f"_mx_{c}")
    return F.when(mx.isNull() | (mx == mn), F.lit(0.0)).otherwise((v - mn) / (mx - mn))


def risk_band(score: F.Column) -> F.Column:
    return F.when(score >= 65, F.lit("Alto")).when(score >= 35, F.lit("Medio")).otherwise(F.lit("Bajo"))


def risk_by_entity(df: DataFrame, entity: str, date_col: str, metric: str, *, negative: list[str],
                   positive: list[str], risk: list[str], neg_weight: float = 30.0, pos_weight: float = 30.0,
                   risk_bonus: float = 45.0, recency_weight: float = 25.0) -> DataFrame:
    """Score every row, then average per entity and band the result.

    Row score = neg_weight * N(negative signal) + pos_weight * (1 - N(positive
    signal)) + (neg_weight + risk_bonus) * N(risk signal) + recency_weight *
    N(days since the latest date), clipped to 0..100, where N is min-max
    scaling over all rows and a null term counts 0 (so a missing positive
    signal counts as worst).  Per entity (as stored, null is one group): mean
    score rounded to 1 decimal, band Alto >= 65 / Medio >= 35 / Bajo, metric
    sum (0 when none), latest date; positions by unrounded score.
    The extremes are a one-row aggregate joined by broadcast and the entity
    aggregation is partial on the map side, so a hot entity is no hot task.
    """
    signals = negative + positive + risk
    base = df.select(
        F.col(entity).alias(entity), F.col(date_col).alias("_d"), clean_double(F.col(metric)).alias("_m"),
        *[clean_double(F.col(c)).alias(c) for c in signals],
    )
    latest = base.agg(F.max("_d").alias("_latest"))
    base = base.crossJoin(F.broadcast(latest)).withColumn("_days", whole_days(F.col("_d"), F.col("_latest")).cast("double"))
    cols = signals + ["_days"]
    ext = base.agg(*[f for c in cols for f in (F.min(c).alias(f"_mn_{c}"), F.max(c).alias(f"_mx_{c}"))])
    scored = base.crossJoin(F.broadcast(ext))
    terms = [F.lit(neg_weight) * F.coalesce(_scaled(c), F.lit(0.0)) for c in negative]
    terms += [F.lit(pos_weight) * (F.lit(1.0) - F.coalesce(_scaled(c), F.lit(0.0))) for c in positive]
    terms += [F.lit(neg_weight + risk_bonus) * F.coalesce(_scaled(c), F.lit(0.0)) for c in risk]
    terms += [F.lit(recency_weight) * F.coalesce(_scaled("_days"), F.lit(0.0))]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    scored = scored.withColumn("_score", F.least(F.lit(100.0), F.greatest(F.lit(0.0), total)))
    per = scored.groupBy(entity).agg(
        F.avg("_score").alias("_raw"), F.coalesce(F.sum("_m"), F.lit(0.0)).alias(metric), F.max("_d").alias("ultima_fecha"),
    )
    per = per.withColumn("puntaje_riesgo", round_half_even(F.col("_raw"), 1))
    ranked = position(materialize(per), [F.col("_raw").desc(), F.col(entity).asc_nulls_first()])
    return ranked.select("posicion", entity, "puntaje_riesgo", risk_band(F.col("puntaje_riesgo")).alias("nivel_riesgo"),
                         metric, "ultima_fecha")
