"""Movements of accounts: the monthly revenue bridge, next quarter's forecast, and support cost by plan.

Lines are the newest versions of the revenue log; an account is the normal
form of its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_label, quarter_label
from ..functions.text import normalize_text
from ..sources.tables import materialize
from ..streaming import upsert
from .accounts import account_name
from .revenue import revenue
from .tickets import typed_tickets


def current_lines(lines: DataFrame) -> DataFrame:
    """The newest version of every revenue line."""
    return upsert.latest_per_key(upsert.clean_nan(lines))


def _by_account(lines: DataFrame, unit: str) -> DataFrame:
    """Revenue of each account in each month or quarter in which it has a line."""
    dated = current_lines(lines).where("fecha IS NOT NULL AND ingresos IS NOT NULL")
    return dated.groupBy(account_name(F.col("cliente")).alias("cuenta"), F.trunc("fecha", unit).alias("start")).agg(F.sum("ingresos").alias("v"))


def bridge(lines: DataFrame) -> DataFrame:
    """Each month's revenue as the month before plus what accounts brought and took.

    An account's months are compared with its own month before and its first
    one, in a window of that account only; its loss shows in the month after
    its last active one.  Months without lines are there too.
    """
    sums = materialize(_by_account(lines, "month"))
    own = Window.partitionBy("cuenta").orderBy("start")
    seen = sums.withColumn("last", F.lag("start").over(own)).withColumn("next", F.lead("start").over(own)).withColumn("before", F.lag("v").over(own))
    follows = F.coalesce(F.col("last") == F.add_months("start", -1), F.lit(False))
    change = F.when(follows, F.col("v") - F.col("before")).otherwise(F.col("v"))
    kind = (F.when(F.col("last").isNull(), "nuevo").when(~follows, "recuperado").when(change > 0, "expansion").otherwise("contraccion"))
    stayed = seen.select("start", "v", kind.alias("kind"), change.alias("change"))
    after = F.add_months("start", 1)
    left = seen.where(F.col("next").isNull() | (F.col("next") > after)).select(
        after.alias("start"), F.lit(0.0).alias("v"), F.lit("perdido").alias("kind"), (-F.col("v")).alias("change"))

    def moved(name: str):
        return F.sum(F.when(F.col("kind") == name, F.col("change")).otherwise(0.0)).alias(name)

    kinds = ["nuevo", "recuperado", "expansion", "contraccion", "perdido"]
    months = stayed.union(left).groupBy("start").agg(
        F.sum("v").alias("final"), *map(moved, kinds), F.count_if(F.col("kind") == "nuevo").alias("cuentas_nuevas"),
        F.count_if(F.col("kind") == "perdido").alias("cuentas_perdidas"))
    span = sums.agg(F.min("start").alias("a"), F.max("start").alias("b")).where("a IS NOT NULL")
    every = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("start"))
    figures = every.join(months, "start", "left").na.fill(0)
    before = F.coalesce(F.lag("final").over(Window.orderBy("start")), F.lit(0.0))  # one row a month
    return figures.select(month_label(F.col("start")).alias("periodo"), before.alias("inicial"), *kinds, "final", "cuentas_nuevas", "cuentas_perdidas")


def forecasts(lines: DataFrame, quarters: int = 4) -> DataFrame:
    """Each account's revenue expected for the last known quarter and the one after.

    An account is expected to repeat the median of its last ``quarters``
    quarters, counting those without lines as 0 from its first one on, so that
    one large invoice is not expected again.  Only earlier quarters enter a
    forecast, so the one for the last quarter shows how the method does.
    """
    sums = materialize(_by_account(lines, "quarter"))
    last = sums.agg(F.max("start").alias("last"))
    aims = F.explode(F.array(F.col("last"), F.add_months("last", 3)))
    known = sums.crossJoin(F.broadcast(last)).select("cuenta", "start", "v", "last", aims.alias("aim")).where(F.col("start") < F.col("aim"))
    ago = (F.months_between("aim", "start") / 3).cast("int")
    history = known.groupBy("cuenta", "aim", "last").agg(
        F.max(ago).alias("age"), F.map_from_entries(F.collect_list(F.when(ago <= quarters, F.struct(ago, F.col("v"))))).alias("recent"))
    spent = F.transform(F.sequence(F.lit(1), F.least(F.lit(quarters), F.col("age"))), lambda k: F.coalesce(F.col("recent")[k], F.lit(0.0)))
    ordered = F.sort_array(spent)
    middle = (F.get(ordered, F.floor((F.size(ordered) - 1) / 2).cast("int")) + F.get(ordered, F.floor(F.size(ordered) / 2).cast("int"))) / 2
    actual = sums.withColumnRenamed("start", "aim").withColumnRenamed("v", "known")
    return history.join(actual, ["cuenta", "aim"], "left").select(
        "cuenta", quarter_label(F.col("aim")).alias("periodo"), middle.alias("pronostico"),
        F.when(F.col("aim") == F.col("last"), F.coalesce("known", F.lit(0.0))).alias("real"))


def plan_costs(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Support cost per plan, each ticket row under the plan its account had that day.

    Tickets and lines of an account are put in one order of days, and a ticket
    takes the plan of the last line up to its day.  Only one row a day is
    ordered, so a large account's window holds its days, not its rows.
    """
    plans = current_lines(lines).where("fecha IS NOT NULL AND plan IS NOT NULL AND cliente IS NOT NULL").select(
        normalize_text(F.col("cliente")).alias("cuenta"), F.to_date("fecha").alias("day"), F.struct("fecha", "record_id", "plan").alias("line"))
    daily = plans.groupBy("cuenta", "day").agg(F.max("line").alias("line"))
    rows = tickets.select(F.when(F.col("cliente").isNotNull(), normalize_text(F.col("cliente"))).alias("cuenta"), F.to_date("fecha").alias("day"),
                          "ticket", "horas", "costo")
    asked = rows.where("cuenta IS NOT NULL AND day IS NOT NULL").select("cuenta", "day").distinct()
    order = Window.partitionBy("cuenta").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    held = asked.join(daily, ["cuenta", "day"], "full").withColumn("line", F.max("line").over(order)).select("cuenta", "day", F.col("line.plan").alias("plan"))
    priced = rows.join(held, ["cuenta", "day"], "left")
    return priced.groupBy(F.when(F.col("plan").isNull(), "sin dato").otherwise(normalize_text(F.col("plan"))).alias("plan")).agg(
        F.count_distinct("ticket").alias("tickets"), F.count_distinct("cuenta").alias("cuentas"),
        F.coalesce(F.sum("horas"), F.lit(0.0)).alias("horas"), F.coalesce(F.sum("costo"), F.lit(0.0)).alias("costo"))


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue by accounts won, regained, grown, shrunk and lost."""
    return bridge(revenue(spark, tables_dir))


def account_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected revenue of every account in the last known and the coming quarter."""
    return forecasts(revenue(spark, tables_dir))


def support_cost_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, accounts, hours and cost of support per plan."""
    return plan_costs(typed_tickets(spark, tables_dir), revenue(spark, tables_dir))
