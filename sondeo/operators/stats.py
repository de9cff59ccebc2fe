"""KPIs, distributions, histograms, correlations, z-score anomalies,
min-max scaling and bounded-error sketches.

Global statistics are one-row aggregates (partial aggregation per
partition, a single merge) joined back by broadcast when rows need them;
nothing here orders or windows raw rows without a partition key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import clean_double, round_half_even
from .ordering import dense_position


def exact_median(values: DataFrame, col: str, accuracy: int = 100000, groups: list[str] | None = None) -> DataFrame:
    """The exact median of ``col`` (mean of the two middle values for an even
    count; null when there is none), per combination of ``groups`` or as one
    row, without gathering the values in one task.

    An approximate quantile pass brackets the middle ranks (rank error at
    most 1/accuracy, the bracket is three times wider on each side), a second
    pass counts the values below the bracket, and only the values inside it
    are counted.  Each different value there stands for as many positions as
    it has rows, so a value that half the rows share is a single row here.
    """
    groups = groups or []
    v = values.select(*groups, F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    half = 3.0 / accuracy
    st = v.groupBy(*groups).agg(F.count("_v").alias("_n"),
                                F.percentile_approx("_v", [max(0.0, 0.5 - half), min(1.0, 0.5 + half)], accuracy).alias("_b"))
    st = st.select(*groups, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
                   F.floor((F.col("_n") - 1) / 2).alias("_k1"), F.ceil((F.col("_n") - 1) / 2).alias("_k2"))
    tagged = v.join(F.broadcast(st), groups) if groups else v.crossJoin(F.broadcast(st))
    below = tagged.groupBy(*groups).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    cand = tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    distinct = cand.groupBy(*groups, "_v").agg(F.count("_v").alias("_c"))
    numbered = dense_position(distinct, [F.col("_v")], F.col("_v"), "_pos", start=0, groups=groups, weight="_c")
    targets = (st.join(below, groups) if groups else st.crossJoin(below)).select(
        *groups, (F.col("_k1") - F.col("_below")).alias("_t1"), (F.col("_k2") - F.col("_below")).alias("_t2"))
    picked = numbered.join(F.broadcast(targets), groups) if groups else numbered.crossJoin(F.broadcast(targets))
    last = F.col("_pos") + F.col("_c") - 1
    picked = picked.where(F.col("_t1").between(F.col("_pos"), last) | F.col("_t2").between(F.col("_pos"), last))
    return picked.groupBy(*groups).agg(F.avg("_v").alias("median"))


def kpi(df: DataFrame, metric: str) -> DataFrame:
    """Headline KPI: total, mean, min, max, median and count of the non-null,
    non-NaN values; all null but ``valid`` when there is none."""
    v = df.select(clean_double(F.col(metric)).alias("_v"))
    base = v.agg(F.sum("_v").alias("total"), F.avg("_v").alias("mean"), F.min("_v").alias("min_value"),
                 F.max("_v").alias("max_value"), F.count("_v").alias("valid"))
    return base.crossJoin(exact_median(v, "_v")).select("total", "mean", "min_value", "max_value", "median", "valid")


def distribution_stats(df: DataFrame, metric: str) -> DataFrame:
    """n, min, max, median, mean and sample standard deviation (null below 2 values)."""
    v = df.select(clean_double(F.col(metric)).alias("_v"))
    base = v.agg(
        F.count("_v").alias("n"), F.min("_v").alias("min_value"), F.max("_v").alias("max_value"), F.avg("_v").alias("mean"),
        F.when(F.count("_v") >= 2, F.stddev_samp("_v")).alias("std"),
    )
    return base.crossJoin(exact_median(v, "_v")).select("n", "min_value", "max_value", "median", "mean", "std")


def _edge_text(edge: Column) -> Column:
    """Edge as a histogram label prints it: 3 decimals (3 significant digits
    below 1 in absolute value), shortest form with at least one decimal."""
    a = F.abs(edge)
    digits = F.when((a < 1) & (a > 0), -F.floor(F.log10(a)).cast("int") - 1 + 3).otherwise(F.lit(3))
    scale = F.pow(F.lit(10.0), digits)
    rounded = F.rint(edge * scale) / scale
    txt = F.regexp_replace(rounded.cast("decimal(38,12)").cast("string"), "0+$", "")
    txt = F.when(txt.endswith("."), F.concat(txt, F.lit("0"))).otherwise(txt)
    return F.when(txt.startswith("-0.") & (rounded == 0), F.lit("-0.0")).otherwise(txt)


def histogram(df: DataFrame, metric: str) -> DataFrame:
    """Equal-width histogram with right-closed bins.

    k = min(10, max(4, floor(sqrt(n)))) bins from min to max with the first
    edge lowered by 0.1 % of the range (a constant column is widened by
    0.1 % each side).  Empty bins are kept; counts add up to n.
    """
    vals = df.select(clean_double(F.col(metric)).alias("_v")).where(F.col("_v").isNotNull())
    st = vals.agg(F.count("_v").alias("_n"), F.min("_v").alias("_mn"), F.max("_v").alias("_mx")).where(F.col("_n") > 0)
    c = F.col("_mn")
    st = st.select(
        F.least(F.lit(10), F.greatest(F.lit(4), F.floor(F.sqrt(F.col("_n"))).cast("int"))).alias("_k"),
        F.when(c < F.col("_mx"), c).when(c == 0, F.lit(-0.001)).otherwise(c - 0.001 * F.abs(c)).alias("_lo"),
        F.when(c < F.col("_mx"), F.col("_mx")).when(c == 0, F.lit(0.001)).otherwise(c + 0.001 * F.abs(c)).alias("_hi"),
        (c < F.col("_mx")).alias("_spread"),
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.col("_k"))

    def edge(i: Column) -> Column:
        plain = F.when(i == F.col("_k"), F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_step"))
        lowered = F.col("_lo") - 0.001 * (F.col("_hi") - F.col("_lo"))
        return F.when((i == 0) & F.col("_spread"), lowered).otherwise(plain)

    guess = F.least(F.col("_k"), F.greatest(F.lit(1), F.ceil((F.col("_v") - F.col("_lo")) / F.col("_step")).cast("int")))
    binned = vals.crossJoin(F.broadcast(st)).withColumn("_g", guess)
    # Correct the arithmetic guess against the actual edges, so a value equal to
    # an edge lands in the bin that edge closes.
    binned = binned.withColumn(
        "bin",
        F.when((F.col("_g") > 1) & (F.col("_v") <= edge(F.col("_g") - 1)), F.col("_g") - 1)
        .when((F.col("_g") < F.col("_k")) & (F.col("_v") > edge(F.col("_g"))), F.col("_g") + 1)
        .otherwise(F.col("_g")),
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    bins = st.select("*", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("bin"))
    bins = bins.select("bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"))
    return (
        bins.join(F.broadcast(counts), "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            F.concat(F.lit("("), _edge_text(F.col("lower")), F.lit(", "), _edge_text(F.col("upper")), F.lit("]")).alias("rango"),
            "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy("bin")
    )


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over rows where both sides are present; null when undefined
    (fewer than two pairs or a constant side)."""
    both = a.isNotNull() & b.isNotNull()
    x = F.when(both, a)
    y = F.when(both, b)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when((F.count(x) >= 2) & (F.stddev_pop(x) > 0) & (F.stddev_pop(y) > 0), r)


def correlation_pairs(df: DataFrame, columns: list[str], top: int = 10) -> DataFrame:
    """Pearson r of every unordered pair of ``columns`` in one aggregation
    pass, grouped by pair, as one row with the sums of all pairs is slow; the ``top`` pairs by |r| (ties by names), rounded to 3 decimals."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    schema = "posicion int, metrica_a string, metrica_b string, correlacion double"
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    base = df.select(*[clean_double(F.col(c)).alias(c) for c in columns])
    sides = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).alias("_x"), F.col(b).alias("_y")) for i, (a, b) in enumerate(pairs)]))
    found = base.select(sides.alias("p")).select("p.*").where("_x IS NOT NULL AND _y IS NOT NULL").groupBy("pair").agg(
        pearson(F.col("_x"), F.col("_y")).alias("r"))
    names = F.array(*[F.struct(F.lit(a).alias("metrica_a"), F.lit(b).alias("metrica_b")) for a, b in pairs])
    stacked = found.where("r IS NOT NULL").select(F.get(names, F.col("pair")).alias("p"), "r").select("p.*", "r")
    order = [F.abs(F.col("r")).desc(), F.col("metrica_a"), F.col("metrica_b")]
    top_rows = stacked.orderBy(*order).limit(top)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicion"), "metrica_a", "metrica_b",
        round_half_even(F.col("r"), 3).alias("correlacion"),
    )


def _relation() -> list[Column]:
    return [F.count(F.lit(1)).alias("pairs"), round_half_even(pearson(F.col("_x"), F.col("_y")), 3).alias("correlacion"),
            F.min("_x").alias("x_min"), F.max("_x").alias("x_max"), F.min("_y").alias("y_min"), F.max("_y").alias("y_max")]


def scatter_relation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pairs of two metrics present on the same row: count, rounded Pearson r
    and the ranges of both sides."""
    xs, ys = clean_double(F.col(x)), clean_double(F.col(y))
    return df.select(xs.alias("_x"), ys.alias("_y")).where(F.col("_x").isNotNull() & F.col("_y").isNotNull()).agg(*_relation())


def pair_relations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``scatter_relation`` of several pairs from one scan: metric_x, metric_y
    and the figures, without a row for a pair that no row has both sides of."""
    if not pairs:
        pairs, df = [("", "")], df.select(F.lit(0.0).alias("")).limit(0)
    sides = F.explode(F.array(*[F.struct(F.lit(x).alias("metric_x"), F.lit(y).alias("metric_y"), clean_double(F.col(f"`{x}`")).alias("_x"),
                                         clean_double(F.col(f"`{y}`")).alias("_y")) for x, y in pairs]))
    rows = df.select(sides.alias("p")).select("p.*").where("_x IS NOT NULL AND _y IS NOT NULL")
    return rows.groupBy("metric_x", "metric_y").agg(*_relation())


def minmax_normalise(df: DataFrame, col: str, out: str) -> DataFrame:
    """Rescale ``col`` to 0..1 with the column's min and max; a constant or
    empty column gives 0 on every row, null rows included."""
    st = df.agg(F.min(col).alias("_mn"), F.max(col).alias("_mx"))
    v = F.col(col).cast("double")
    return df.crossJoin(F.broadcast(st)).withColumn(
        out,
        F.when(F.col("_mx").isNull() | (F.col("_mx") == F.col("_mn")), F.lit(0.0))
        .otherwise((v - F.col("_mn")) / (F.col("_mx") - F.col("_mn"))),
    ).drop("_mn", "_mx")


def severity(z: Column) -> Column:
    return F.when(F.abs(z) >= 2, F.lit("Alta")).when(F.abs(z) >= 1.3, F.lit("Media")).otherwise(F.lit("Baja"))


def zscore_anomalies(df: DataFrame, value: str, label: str, *, limit: int = 10, fallback: int = 5,
                     threshold: float = 1.3, small: bool = False) -> DataFrame:
    """Flag rows whose ``value`` departs from the mean by |z| >= threshold.

    z uses the population standard deviation (1 when it is 0) and is rounded
    to 2 decimals before the thresholds.  Returns the first ``limit`` flagged
    rows by |z| (ties by ``label``); when none is flagged, the ``fallback``
    rows with the largest value.  No rows when the value has at most one
    distinct value.  ``small`` marks an input of few rows (e.g. periods).
    """
    vals = df.where(F.col(value).isNotNull())
    st = vals.agg(
        F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_sd"),
        F.min(value).alias("_mn"), F.max(value).alias("_mx"),
    )
    z = round_half_even((F.col(value) - F.col("_mean")) / F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")), 2)
    scored = vals.crossJoin(F.broadcast(st)).where(F.col("_mn") < F.col("_mx")).withColumn("z_score", z)
    flagged = scored.where(F.abs("z_score") >= threshold).orderBy(F.abs("z_score").desc(), F.col(label)).limit(limit)
    any_flag = flagged.agg(F.count(F.lit(1)).alias("_hits"))
    top = scored.orderBy(F.col(value).desc(), F.col(label)).limit(fallback)
    top = top.crossJoin(F.broadcast(any_flag)).where(F.col("_hits") == 0).drop("_hits")
    keep = [c for c in scored.columns if not c.startswith("_")]
    out = flagged.select(*keep, F.lit(0).alias("_kind")).unionByName(top.select(*keep, F.lit(1).alias("_kind")))
    order = [F.col("_kind"), F.when(F.col("_kind") == 0, -F.abs("z_score")), F.when(F.col("_kind") == 1, -F.col(value)), F.col(label)]
    return out.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicion"), *keep,
                      severity(F.col("z_score")).alias("severidad"))


def approx_quantiles(df: DataFrame, metric: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Quantiles with rank error at most 1/accuracy (Greenwald-Khanna
    summaries merged across partitions); one row per probability, no rows
    when there is no value."""
    v = clean_double(F.col(metric))
    q = df.select(v.alias("_v")).agg(F.count("_v").alias("_n"), F.percentile_approx("_v", probs, accuracy).alias("_q"))
    return q.where(F.col("_n") > 0).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def heavy_hitters(df: DataFrame, key: Column, name: str, min_share: float = 0.01, sample_fraction: float | None = None,
                  seed: int = 17) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows with their row counts.

    Counts are exact per key with map-side partial aggregation (a hot key
    ships one partial count per partition); only keys at or above half the
    share are kept before anything is ordered, so the survivors are at most
    2/min_share rows.  With ``sample_fraction`` the counts come from a
    Bernoulli sample scaled back up, trading exactness for a smaller scan.
    """
    base = df.select(key.alias(name))
    scale = 1.0
    if sample_fraction is not None and 0 < sample_fraction < 1:
        base = base.sample(withReplacement=False, fraction=sample_fraction, seed=seed)
        scale = 1.0 / sample_fraction
    counts = base.groupBy(name).agg((F.count(F.lit(1)) * F.lit(scale)).alias("_c"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("_c") >= F.col("_n") * (min_share * 0.75))
        .select(name, F.round(F.col("_c")).cast("long").alias("lines_estimate"))
    )


def sqrt_floor(n: int) -> int:
    return int(math.isqrt(n))
