"""Analyses of the revenue log (one line per account, product and day).

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame with the answer's columns.  The SQL constants beside
some of them state the same answer in plain SQL over a view named
``revenue_records``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_label, month_label, quarter_label, week_label, year_label
from ..functions.numbers import clean_double, pct
from ..functions.text import clip_text, group_label
from ..operators import profile as prof
from ..operators import ranking, stats, timeline
from ..operators.risk import risk_by_entity
from ..operators.words import top_words, top_words_by_group
from ..sources.sink import write_json_lines
from ..sources.tables import new_output_dir, read_table
from ..streaming import upsert

TABLE = "revenue_records"
DATE, METRIC = "fecha", "ingresos"


def revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


# ---------------------------------------------------------------- groups

def group_sum_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product with each product's share of the total."""
    return ranking.group_sum_share(revenue(spark, tables_dir), "producto", METRIC)


GROUP_SUM_SHARE_SQL = """
WITH g AS (
  SELECT CASE WHEN producto IS NULL THEN 'Sin dato'
              WHEN length(trim(regexp_replace(producto, '\\s+', ' ', 'g'))) > 80
              THEN rtrim(substr(trim(regexp_replace(producto, '\\s+', ' ', 'g')), 1, 79)) || '...'
              ELSE trim(regexp_replace(producto, '\\s+', ' ', 'g')) END AS producto,
         sum(CASE WHEN isnan(ingresos) THEN NULL ELSE ingresos END) AS ingresos
  FROM revenue_records GROUP BY 1)
SELECT producto, ingresos,
       CASE WHEN (SELECT sum(ingresos) FROM g WHERE ingresos IS NOT NULL) = 0 THEN 0.0
            ELSE round_even(100.0 * ingresos / (SELECT sum(ingresos) FROM g WHERE ingresos IS NOT NULL), 2) END AS participacion_pct
FROM g WHERE ingresos IS NOT NULL
"""


def ranking_desc(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n accounts with the most revenue."""
    return ranking.ranking(revenue(spark, tables_dir), "cliente", METRIC, n)


def _label_sql(col: str) -> str:
    clean = f"trim(regexp_replace({col}, '\\s+', ' ', 'g'))"
    return (f"CASE WHEN {col} IS NULL THEN 'Sin dato' WHEN length({clean}) > 80 "
            f"THEN rtrim(substr({clean}, 1, 79)) || '...' ELSE {clean} END")


def _ranking_sql(col: str, direction: str, n: int) -> str:
    return f"""
WITH g AS (
  SELECT {_label_sql(col)} AS {col}, sum(CASE WHEN isnan(ingresos) THEN NULL ELSE ingresos END) AS ingresos
  FROM revenue_records GROUP BY 1),
k AS (SELECT * FROM g WHERE ingresos IS NOT NULL),
t AS (SELECT sum(ingresos) AS total FROM k)
SELECT CAST(row_number() OVER (ORDER BY ingresos {direction}, {col}) AS INTEGER) AS posicion, {col}, ingresos,
       CASE WHEN total = 0 THEN 0.0 ELSE round_even(100.0 * ingresos / total, 2) END AS participacion_pct
FROM k, t ORDER BY ingresos {direction}, {col} LIMIT {n}
"""


RANKING_DESC_SQL = _ranking_sql("cliente", "DESC", 10)
RANKING_ASC_SQL = _ranking_sql("responsable_cuenta", "ASC", 10)


def ranking_asc(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n account owners with the least revenue."""
    return ranking.ranking(revenue(spark, tables_dir), "responsable_cuenta", METRIC, n, ascending=True)


def segment_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by segment with the leaders' concentration."""
    out = ranking.concentration(revenue(spark, tables_dir), "segmento", METRIC, n=12, leaders=5)
    return out.select("posicion", "segmento", "ingresos", "participacion_pct", F.col("top5_ingresos"), "leader_share")


def ranking_headline(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Subtotal of the top n accounts, leader share and gap 1-2."""
    df = revenue(spark, tables_dir)
    grouped = ranking.group_sum_share(df, "cliente", METRIC)
    ranked = ranking.rank_groups(grouped, "cliente", METRIC, n)
    return ranking.ranking_headline(ranked, grouped, "cliente", METRIC)


def pie_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue pie slices by sales channel."""
    return ranking.pie_slices(revenue(spark, tables_dir), "canal", METRIC, 8)


def bar_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar chart points of revenue by country."""
    return ranking.bar_points(revenue(spark, tables_dir), "pais", METRIC, 24)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per account state."""
    return ranking.value_counts(revenue(spark, tables_dir), "estado")


VALUE_COUNTS_SQL = """
SELECT estado, count(*) AS rows,
       round_even(100.0 * count(*) / (SELECT count(*) FROM revenue_records), 2) AS share
FROM revenue_records WHERE estado IS NOT NULL GROUP BY estado
"""


def account_revenue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: lines, revenue and margin sums, first and last date,
    mean satisfaction and the number of distinct products."""
    df = revenue(spark, tables_dir)
    return df.groupBy(group_label(F.col("cliente")).alias("cliente")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(clean_double(F.col("ingresos"))).alias("ingresos"),
        F.sum(clean_double(F.col("margen_bruto"))).alias("margen_bruto"), F.min(DATE).alias("first_fecha"),
        F.max(DATE).alias("last_fecha"), F.avg("nps").alias("nps_mean"), F.count_distinct("producto").alias("products"),
    )


ACCOUNT_REVENUE_PROFILE_SQL = """
SELECT CASE WHEN cliente IS NULL THEN 'Sin dato'
            WHEN length(trim(regexp_replace(cliente, '\\s+', ' ', 'g'))) > 80
            THEN rtrim(substr(trim(regexp_replace(cliente, '\\s+', ' ', 'g')), 1, 79)) || '...'
            ELSE trim(regexp_replace(cliente, '\\s+', ' ', 'g')) END AS cliente,
       count(*) AS lines,
       sum(CASE WHEN isnan(ingresos) THEN NULL ELSE ingresos END) AS ingresos,
       sum(CASE WHEN isnan(margen_bruto) THEN NULL ELSE margen_bruto END) AS margen_bruto,
       min(fecha) AS first_fecha, max(fecha) AS last_fecha, avg(nps) AS nps_mean,
       count(DISTINCT producto) AS products
FROM revenue_records GROUP BY 1
"""


# ---------------------------------------------------------------- stats

def kpi_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, mean, min, max, median and valid count of revenue."""
    return stats.kpi(revenue(spark, tables_dir), METRIC)


KPI_METRIC_SQL = """
SELECT sum(v) AS total, avg(v) AS mean, min(v) AS min_value, max(v) AS max_value,
       median(v) AS median, count(v) AS valid
FROM (SELECT CASE WHEN isnan(ingresos) THEN NULL ELSE ingresos END AS v FROM revenue_records)
"""


def distribution_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of revenue per line."""
    return stats.distribution_stats(revenue(spark, tables_dir), METRIC)


DISTRIBUTION_STATS_SQL = """
SELECT count(v) AS n, min(v) AS min_value, max(v) AS max_value, median(v) AS median, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std
FROM (SELECT CASE WHEN isnan(ingresos) THEN NULL ELSE ingresos END AS v FROM revenue_records)
"""


def histogram_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of revenue per line."""
    return stats.histogram(revenue(spark, tables_dir), METRIC)


def scatter_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relation of revenue and gross margin."""
    return stats.scatter_relation(revenue(spark, tables_dir), "ingresos", "margen_bruto")


SCATTER_RELATION_SQL = """
SELECT count(*) AS pairs, round_even(corr(x, y), 3) AS correlacion,
       min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
FROM (SELECT ingresos AS x, margen_bruto AS y FROM revenue_records
      WHERE ingresos IS NOT NULL AND NOT isnan(ingresos) AND margen_bruto IS NOT NULL AND NOT isnan(margen_bruto))
"""


def correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest linear relations between the numeric columns."""
    df = revenue(spark, tables_dir)
    return stats.correlation_pairs(df, prof.numeric_role_columns(df), 10)


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue quantiles with a bounded rank error."""
    return stats.approx_quantiles(revenue(spark, tables_dir), METRIC, [0.1, 0.25, 0.5, 0.75, 0.9, 0.99])


def approx_top_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts holding at least 1 % of the revenue lines."""
    return stats.heavy_hitters(revenue(spark, tables_dir), group_label(F.col("cliente")), "cliente", 0.01)


# ---------------------------------------------------------------- time

def period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, week, month, quarter and year label of every dated line."""
    df = revenue(spark, tables_dir).where(F.col(DATE).isNotNull())
    d = F.col(DATE)
    return df.select("record_id", DATE, day_label(d).alias("d"), week_label(d).alias("w"), month_label(d).alias("m"),
                     quarter_label(d).alias("q"), year_label(d).alias("y"))


PERIOD_LABELS_SQL = """
SELECT record_id, fecha, strftime(fecha, '%Y-%m-%d') AS d,
       strftime(date_trunc('week', fecha), '%Y-%m-%d') || '/' || strftime(date_trunc('week', fecha) + INTERVAL 6 DAY, '%Y-%m-%d') AS w,
       strftime(fecha, '%Y-%m') AS m, strftime(fecha, '%Y') || 'Q' || CAST(quarter(fecha) AS VARCHAR) AS q,
       strftime(fecha, '%Y') AS y
FROM revenue_records WHERE fecha IS NOT NULL
"""


def trend_by_period(spark: SparkSession, tables_dir: str, granularity: str = "M") -> DataFrame:
    """Revenue per calendar month, oldest first."""
    return timeline.trend(revenue(spark, tables_dir), DATE, METRIC, granularity)


TREND_BY_PERIOD_SQL = """
SELECT strftime(fecha, '%Y-%m') AS periodo, sum(ingresos) AS ingresos
FROM revenue_records WHERE fecha IS NOT NULL AND ingresos IS NOT NULL AND NOT isnan(ingresos)
GROUP BY 1 ORDER BY 1
"""


def trend_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per period at the granularity chosen from the time span."""
    return timeline.trend_auto(revenue(spark, tables_dir), DATE, METRIC)


def trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall and last-period change, peak and low period."""
    periods = timeline.trend_auto(revenue(spark, tables_dir), DATE, METRIC)
    return timeline.trend_report(periods, METRIC)


def _drivers(df: DataFrame, pair: DataFrame, granularity) -> DataFrame:
    return timeline.period_drivers(df, DATE, METRIC, "responsable_cuenta", pair, granularity)


def change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who moved revenue between the last two periods."""
    df = revenue(spark, tables_dir)
    periods = timeline.trend_auto(df, DATE, METRIC)
    pair = timeline.last_two_periods(periods, METRIC).crossJoin(timeline.granularity_frame(df, DATE, METRIC))
    return _drivers(df, pair.select("previous_period", "latest_period", "granularity"), "granularity")


def change_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline of the last-period change with its largest driver."""
    df = revenue(spark, tables_dir)
    periods = timeline.trend_auto(df, DATE, METRIC)
    pair = timeline.last_two_periods(periods, METRIC)
    drivers = _drivers(df, pair.crossJoin(timeline.granularity_frame(df, DATE, METRIC)).select(
        "previous_period", "latest_period", "granularity"), "granularity")
    top = drivers.where(F.col("posicion") == 1).select(F.col("responsable_cuenta").alias("top_driver"),
                                                         F.col("variacion").alias("top_driver_variacion"))
    delta = F.col("latest_total") - F.col("previous_total")
    return pair.crossJoin(top).select(
        "previous_period", "latest_period", "previous_total", "latest_total", delta.alias("delta"),
        timeline.change_pct(F.col("previous_total"), F.col("latest_total")).alias("change_pct"),
        F.when(delta >= 0, F.lit("aumentó")).otherwise(F.lit("disminuyó")).alias("direction"),
        "top_driver", "top_driver_variacion",
    )


def owner_drop_drivers(spark: SparkSession, tables_dir: str, previous: str = "2025Q4", latest: str = "2026Q1") -> DataFrame:
    """Account owners' revenue between two chosen quarters."""
    pair = spark.range(1).select(F.lit(previous).alias("previous_period"), F.lit(latest).alias("latest_period"))
    start = min(timeline.quarter_bounds(previous)[0], timeline.quarter_bounds(latest)[0])
    end = max(timeline.quarter_bounds(previous)[1], timeline.quarter_bounds(latest)[1])
    return timeline.period_drivers(revenue(spark, tables_dir), DATE, METRIC, "responsable_cuenta", pair, "Q", date_range=(start, end))


OWNER_DROP_DRIVERS_SQL = """
WITH r AS (
  SELECT CASE WHEN responsable_cuenta IS NULL THEN 'Sin dato'
              WHEN length(trim(regexp_replace(responsable_cuenta, '\\s+', ' ', 'g'))) > 80
              THEN rtrim(substr(trim(regexp_replace(responsable_cuenta, '\\s+', ' ', 'g')), 1, 79)) || '...'
              ELSE trim(regexp_replace(responsable_cuenta, '\\s+', ' ', 'g')) END AS responsable_cuenta,
         strftime(fecha, '%Y') || 'Q' || CAST(quarter(fecha) AS VARCHAR) AS p,
         CASE WHEN isnan(ingresos) THEN NULL ELSE ingresos END AS v
  FROM revenue_records WHERE fecha IS NOT NULL),
g AS (
  SELECT responsable_cuenta,
         coalesce(sum(v) FILTER (WHERE p = '2025Q4'), 0.0) AS anterior,
         coalesce(sum(v) FILTER (WHERE p = '2026Q1'), 0.0) AS actual
  FROM r WHERE p IN ('2025Q4', '2026Q1') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY abs(actual - anterior) DESC, responsable_cuenta) AS INTEGER) AS posicion,
       responsable_cuenta, anterior, actual, actual - anterior AS variacion,
       CASE WHEN anterior <> 0 THEN round_even(100.0 * (actual - anterior) / anterior, 2) END AS variacion_pct
FROM g
"""


def anomalies_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods whose revenue departs strongly from the usual level."""
    periods = timeline.trend_auto(revenue(spark, tables_dir), DATE, METRIC).select("periodo", METRIC)
    out = stats.zscore_anomalies(periods, METRIC, "periodo", small=True)
    return out.select("posicion", "periodo", METRIC, "z_score", "severidad")


# ---------------------------------------------------------------- risk

def risk_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn risk score and band of every account."""
    return risk_by_entity(revenue(spark, tables_dir), "cliente", DATE, METRIC,
                          negative=["tickets_soporte"], positive=["nps"], risk=["riesgo_churn"])


# ---------------------------------------------------------------- text

STOP_WORDS = ("the a an and or to of in for from with by on at is are was were be been "
              "que para por con los las una uno este esta de del el la en y o un al se es son como mas pero sin sus tus mis mi tu su").split()


def word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent words of the revenue comments."""
    return top_words(revenue(spark, tables_dir), "comentarios", STOP_WORDS, 15)


def comment_words_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top comment words per customer segment."""
    df = revenue(spark, tables_dir).select(group_label(F.col("segmento")).alias("segmento"), "comentarios")
    return top_words_by_group(df, "segmento", "comentarios", STOP_WORDS, 15)


def clip_comments(spark: SparkSession, tables_dir: str, n: int = 160) -> DataFrame:
    """Comments clipped for display."""
    df = revenue(spark, tables_dir).where(F.col("comentarios").isNotNull())
    return df.select("record_id", clip_text(F.col("comentarios"), n).alias("clipped"))


# ---------------------------------------------------------------- profile

def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every column."""
    p = prof.column_profile(revenue(spark, tables_dir))
    return p.select("name", "semantic_type", "missing", "missing_pct", "n_unique", "min_value", "max_value", "mean",
                    "median", "sum", "min_date", "max_date")


def semantic_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semantic type and role of every column."""
    return prof.semantic_types(prof.column_types(revenue(spark, tables_dir)))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, missing cells and the columns of each role."""
    return prof.table_profile(prof.column_types(revenue(spark, tables_dir)))


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent values of every non-numeric column."""
    df = revenue(spark, tables_dir)
    return prof.top_values(df, prof.column_profile(df), 8)


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per column, worst first."""
    return prof.missing_report(prof.column_types(revenue(spark, tables_dir)))


def quality_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality warnings of the profile."""
    return prof.quality_warnings(prof.table_profile(prof.column_types(revenue(spark, tables_dir))))


def column_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column map answer."""
    return prof.column_map(prof.column_profile(revenue(spark, tables_dir)))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheap distinct-count estimates per column."""
    return prof.approx_column_profile(revenue(spark, tables_dir))


# ---------------------------------------------------------------- briefs

def _top_labels(df: DataFrame, dim: str, n: int) -> DataFrame:
    return ranking.rank_groups(ranking.group_sum_share(df, dim, METRIC), dim, METRIC, n)


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, missing cells, totals, top segments and last-period change."""
    df = revenue(spark, tables_dir)
    table = prof.table_profile(prof.column_types(df)).select("rows", "columns_count", "missing_pct")
    k = stats.kpi(df, METRIC).select("total", "mean")
    top = _top_labels(df, "segmento", 8)
    tops = top.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("posicion", "segmento"))), lambda s: s["segmento"]).alias("top_groups"),
        F.max(F.when(F.col("posicion") == 1, F.col(METRIC))).alias("_leader"),
    )
    report = timeline.trend_report(timeline.trend_auto(df, DATE, METRIC), METRIC).select(
        "previous_period", "last_period", "last_change_pct")
    report = spark.range(1).join(report, how="left").drop("id")
    return table.crossJoin(k).crossJoin(tops).crossJoin(report).select(
        "rows", "columns_count", "missing_pct", "total", "mean", "top_groups",
        pct(F.col("_leader"), F.col("total")).alias("leader_share"), "previous_period", "last_period", "last_change_pct",
    )


def executive_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, mean, five leading products and last-period movement."""
    df = revenue(spark, tables_dir)
    top = _top_labels(df, "producto", 5).select("posicion", "producto", METRIC)
    k = stats.kpi(df, METRIC).select("total", "mean")
    pair = timeline.last_two_periods(timeline.trend_auto(df, DATE, METRIC), METRIC)
    delta = spark.range(1).join(pair.select((F.col("latest_total") - F.col("previous_total")).alias("delta")), how="left").drop("id")
    return top.crossJoin(k).crossJoin(delta).select("posicion", "producto", METRIC, "total", "mean", "delta").orderBy("posicion")


# ---------------------------------------------------------------- outputs

def export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every revenue line as a JSON-safe JSON line and read them back."""
    path = new_output_dir(spark, "export_records")
    write_json_lines(revenue(spark, tables_dir), path)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.record_id").cast("long").alias("record_id"), F.col("value").alias("json"))


def revenue_current_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the revenue log into the current-state table at ``table_dir``, keyed by record_id; a new table if none is named."""
    return upsert.merge(spark, revenue(spark, tables_dir), table_dir or new_output_dir(spark, "revenue_current"))
