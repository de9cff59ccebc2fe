"""Analyses of accounts over time: profitability, retention, and how closed months move.

An account is the normal form of its name, so case, accents and spacing never
split it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_label
from ..functions.numbers import pct
from ..functions.text import normalize_text
from ..streaming import upsert
from .revenue import revenue
from .tickets import typed_tickets


def account_name(name: Column) -> Column:
    return F.when(name.isNull(), F.lit("sin dato")).otherwise(normalize_text(name))


def profitability(lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Revenue and margin of each account against what its support tickets cost.

    ``lines`` are versions of revenue lines, of which the newest counts;
    ``tickets`` are typed.  A reopened ticket counts once.  An account that is
    missing on one side has 0 there.
    """
    current = upsert.latest_per_key(upsert.clean_nan(lines))
    earned = current.groupBy(account_name(F.col("cliente")).alias("cuenta")).agg(
        F.sum("ingresos").alias("ingresos"), F.sum("margen_bruto").alias("margen_bruto"))
    spent = tickets.groupBy(account_name(F.col("cliente")).alias("cuenta")).agg(
        F.count_distinct("ticket").alias("tickets"), F.sum("horas").alias("horas"), F.sum("costo").alias("costo"))
    both = earned.join(spent, "cuenta", "full").na.fill(0)
    return both.select("cuenta", "ingresos", "margen_bruto", "tickets", "horas", "costo",
                       (F.col("margen_bruto") - F.col("costo")).alias("margen_neto"))


def retention(lines: DataFrame) -> DataFrame:
    """How many accounts of each starting month are active in that and later months."""
    active = lines.where("cliente IS NOT NULL AND fecha IS NOT NULL").select(
        normalize_text(F.col("cliente")).alias("cuenta"), F.trunc("fecha", "month").alias("mes")).distinct()
    first = active.groupBy("cuenta").agg(F.min("mes").alias("inicio"))
    sizes = first.groupBy("inicio").agg(F.count("*").alias("cohorte_cuentas"))
    counts = active.join(first, "cuenta").groupBy("inicio", "mes").agg(F.count("*").alias("cuentas"))
    return counts.join(sizes, "inicio").select(
        month_label(F.col("inicio")).alias("cohorte"), month_label(F.col("mes")).alias("periodo"),
        F.months_between("mes", "inicio").cast("int").alias("meses"), "cuentas", "cohorte_cuentas",
        pct(F.col("cuentas"), F.col("cohorte_cuentas")).alias("retencion_pct"))


def month_revisions(lines: DataFrame) -> DataFrame:
    """How far each month's revenue moved after the month closed.

    Rows of one record_id are versions of a line.  ``cierre`` sums the versions
    valid when the next month began, ``actual`` the newest ones;
    ``late_lines`` of the latter had no version before the month's end.
    """
    loaded = upsert.latest_per_key(upsert.clean_nan(lines).withColumn("_version", F.struct("record_id", "cargado_en")), "_version")
    versions = Window.partitionBy("record_id").orderBy("cargado_en")
    rows = loaded.select("fecha", F.coalesce("ingresos", F.lit(0.0)).alias("v"), "cargado_en",
                         F.lead("cargado_en").over(versions).alias("next"), F.first("cargado_en").over(versions).alias("first"))
    close = F.add_months(F.trunc("fecha", "month"), 1).cast("timestamp_ntz")
    marked = rows.where("fecha IS NOT NULL").select(
        month_label(F.col("fecha")).alias("periodo"), "v", F.col("next").isNull().alias("newest"), (F.col("first") >= close).alias("late"),
        ((F.col("cargado_en") < close) & (F.col("next").isNull() | (F.col("next") >= close))).alias("valid"))
    months = marked.where("newest OR valid").groupBy("periodo").agg(
        F.sum(F.when(F.col("valid"), F.col("v")).otherwise(0.0)).alias("cierre"),
        F.sum(F.when(F.col("newest"), F.col("v")).otherwise(0.0)).alias("actual"),
        F.count_if(F.col("newest") & F.col("late")).alias("late_lines"))
    revision = F.col("actual") - F.col("cierre")
    return months.select("periodo", "cierre", "actual", revision.alias("revision"),
                         F.when(F.col("cierre") != 0, pct(revision, F.col("cierre"))).alias("revision_pct"), "late_lines")


def account_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with revenue, margin, support cost and what is left."""
    return profitability(revenue(spark, tables_dir), typed_tickets(spark, tables_dir))


def account_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active accounts by starting month and month."""
    return retention(revenue(spark, tables_dir))


def closed_month_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each month at its close and now."""
    return month_revisions(revenue(spark, tables_dir))
