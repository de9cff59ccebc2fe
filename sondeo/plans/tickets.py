"""Analyses of the support-ticket export, which arrives with every field as text.

``typed_tickets`` is the one typed view every other ticket analysis starts
from: hours, cost and satisfaction read as numbers (Anglo reading), the
opening date read from its mixed formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import week_label
from ..functions.numbers import anglo_reading
from ..functions.text import group_label
from ..operators import ranking, stats
from ..operators.ordering import count_below, dense_position, position
from ..operators.typing import number_format_report, parse_date_column
from ..sources.tables import materialize, new_output_dir, read_table

TABLE = "ticket_rows"
TEXT_COLUMNS = ["ticket", "fecha", "cliente", "agente", "canal", "prioridad", "horas", "costo", "nps", "estado", "comentario"]
NUMBER_COLUMNS = ["horas", "costo", "nps"]


def tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def type_tickets(raw: DataFrame) -> DataFrame:
    """Typed ticket rows: numbers by their Anglo reading, dates parsed."""
    dated = parse_date_column(raw, "fecha", "_fecha_ts")
    return dated.select(
        "row_id", "ticket", F.col("_fecha_ts").alias("fecha"), "cliente", "agente", "canal", "prioridad",
        *[anglo_reading(F.col(c)).alias(c) for c in ("horas", "costo", "nps")], "estado", "comentario",
    )


def typed_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_tickets(tickets(spark, tables_dir))


def parse_messy_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which text columns hold numbers, and in which regional format."""
    raw = tickets(spark, tables_dir)
    cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    return number_format_report(raw, cols)


def parse_mixed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening dates read from their mixed formats."""
    return parse_date_column(tickets(spark, tables_dir), "fecha", "fecha_ts").select("row_id", "fecha_ts")


def ticket_rows_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed ticket table to the shared folder and read it back."""
    path = new_output_dir(spark, "ticket_rows_typed")
    typed_tickets(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def anomalies_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets with unusual cost, positioned by row order (no date used)."""
    typed = typed_tickets(spark, tables_dir).select("row_id", "costo")
    flagged = stats.zscore_anomalies(typed.where(F.col("costo").isNotNull()), "costo", "row_id")
    with_fila = count_below(flagged, tickets(spark, tables_dir).select("row_id"), "row_id", "fila")
    return with_fila.select("fila", "row_id", "costo", "z_score", "severidad", "posicion").orderBy("posicion").drop("posicion")


def ticket_cost_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts ranked by support cost, with ticket counts."""
    typed = typed_tickets(spark, tables_dir)
    grouped = ranking.group_sum_share(typed, "cliente", "costo")
    tickets_per = typed.groupBy(group_label(F.col("cliente")).alias("cliente")).agg(F.count(F.lit(1)).alias("tickets"))
    joined = grouped.join(tickets_per, "cliente")
    ranked = position(materialize(joined), [F.col("costo").desc(), F.col("cliente")])
    return ranked.select("posicion", "cliente", "costo", "participacion_pct", "tickets")


def ticket_hours_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly series of support hours."""
    typed = typed_tickets(spark, tables_dir).where(F.col("fecha").isNotNull() & F.col("horas").isNotNull())
    return typed.groupBy(week_label(F.col("fecha")).alias("periodo")).agg(
        F.sum("horas").alias("horas"), F.count(F.lit(1)).alias("tickets")).orderBy("periodo")


def minmax_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket hours rescaled to 0..1."""
    typed = typed_tickets(spark, tables_dir).select("row_id", "horas")
    return stats.minmax_normalise(typed, "horas", "horas_norm").select("row_id", "horas_norm")


def record_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket row as one readable 'Registro n: column: value; ...' line."""
    raw = tickets(spark, tables_dir)
    numbered = dense_position(raw, [F.col("row_id")], F.col("row_id"), "n")
    pairs = [F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.concat(F.lit(c + ": "), F.col(c))) for c in TEXT_COLUMNS]
    line = F.concat(F.lit("Registro "), F.col("n").cast("string"), F.lit(": "), F.concat_ws("; ", *pairs))
    return numbered.select("row_id", "n", line.alias("line"))


def preview_rows(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """First rows of the typed table with dates printed as days."""
    limit = max(1, min(int(limit), 200))
    typed = typed_tickets(spark, tables_dir)
    return typed.orderBy("row_id").limit(limit).select(
        "row_id", "ticket", F.date_format("fecha", "yyyy-MM-dd").alias("fecha"), "cliente", "horas", "costo", "nps", "estado")
