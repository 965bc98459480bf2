"""Ledger operators: running balances, monthly closing balances, daily calendars.

A ledger is rows of (entity, date, signed amount) with no order within a
day. Running balances use a range frame so rows of one day share the
end-of-day value; calendars are built per entity from the data's own bounds
with ``sequence`` + ``explode`` (no driver-side date loops).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_running_balance(ledger: DataFrame, key: str, date: str, amount: str,
                          out: str = "running_balance") -> DataFrame:
    """Per (entity, date) with rows: the day's flow, row count and end-of-day balance.

    The day totals are a partial aggregation, so the ordered window runs over
    an entity's distinct dates, never over its rows: a customer holding a
    third of the ledger still has at most one row per calendar day here.
    """
    days = ledger.groupBy(key, date).agg(F.sum(amount).alias("flow"), F.count("*").alias("rows"))
    w = (Window.partitionBy(key).orderBy(F.col(date))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn(out, F.sum("flow").over(w))


def running_balance(ledger: DataFrame, key: str, date: str, amount: str,
                    out: str = "running_balance") -> DataFrame:
    """Attach the sum of ``amount`` over the entity's rows dated on or before each row's date.

    Same-day rows (which have no order) all carry the end-of-day value. The
    balance is computed per day (:func:`daily_running_balance`) and joined
    back on (entity, date), which spreads a large entity's rows by date.
    Entity and date must be non-null.
    """
    days = daily_running_balance(ledger, key, date, amount, out).select(key, date, out)
    return ledger.join(days, [key, date], "inner").select(*ledger.columns, out)


def daily_flows(ledger: DataFrame, key: str, date: str, amount: str) -> DataFrame:
    """One row per (entity, date) with transactions: the day's net ``flow``."""
    return ledger.groupBy(key, date).agg(F.sum(amount).alias("flow"))


def closing_calendar(flows: DataFrame, key: str, date: str, last_day) -> DataFrame:
    """Every day from each entity's first dated row through ``last_day`` (a Column).

    Returns (key, day, flow, closing): flow is 0 on idle days and closing is
    the balance at the end of the day. The running balance is taken over the
    entity's days with transactions only; each of those rows is then expanded
    to the days until the entity's next transaction, so idle days never need
    a join back to the flows. The expansion keeps the partitioning by entity.
    """
    w = Window.partitionBy(key).orderBy(date)
    spans = flows.select(
        key, F.col(date).alias("__d"), "flow",
        F.sum("flow").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("closing"),
        F.coalesce(F.date_sub(F.lead(date).over(w), 1), last_day).alias("__end"))
    days = spans.select(key, "__d", "flow", "closing",
                        F.explode(F.sequence(F.col("__d"), F.col("__end"))).alias("day"))
    return days.select(
        key, "day",
        F.when(F.col("day") == F.col("__d"), F.col("flow")).otherwise(F.lit(0)).cast("long").alias("flow"),
        F.col("closing").cast("long").alias("closing"))


def monthly_closing(ledger: DataFrame, key: str, date: str, amount: str) -> DataFrame:
    """Per entity, every month from its first through the ledger's last month.

    Returns (key, month_start, net_flow, closing_balance); idle months carry
    the previous closing balance.
    """
    monthly = (ledger.withColumn("month_start", F.trunc(date, "month"))
               .groupBy(key, "month_start").agg(F.sum(amount).alias("net_flow")))
    last_month = monthly.agg(F.max("month_start")).scalar()
    firsts = monthly.groupBy(key).agg(F.min("month_start").alias("__first"))
    months = firsts.select(
        key,
        F.explode(F.sequence(F.col("__first"), last_month, F.expr("INTERVAL 1 MONTH")))
        .alias("month_start"))
    filled = (months.join(monthly, [key, "month_start"], "left")
              .withColumn("net_flow", F.coalesce("net_flow", F.lit(0)).cast("long")))
    w = (Window.partitionBy(key).orderBy("month_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.withColumn("closing_balance", F.sum("net_flow").over(w).cast("long"))
