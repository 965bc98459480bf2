"""Banking analytics over a customer ledger and node allocation stints.

``customer_transactions`` holds unsigned amounts whose type gives the sign
(deposits add, purchases and withdrawals subtract) and has no order within a
day. ``customer_nodes`` holds stints of customers on (region, node) pairs;
an end date of 9999-12-31 marks a stint still open.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.rounding import pct_half_up, ratio_half_up
from casebook.operators.ledger import (
    closing_calendar, daily_flows, daily_running_balance, monthly_closing, running_balance)
from casebook.sources.storage import output_path, write_and_read
from casebook.sources.tables import read_table

TXN_TYPES = ("deposit", "purchase", "withdrawal")
OPEN_END = dt.date(9999, 12, 31)


# ---------------------------------------------------------------- ledger

def normalise_ledger(raw: DataFrame) -> DataFrame:
    """Raw ledger with normalised type, validity and signed amount.

    Adds ``txn_type`` (trimmed, lower-cased), ``signed_amount`` and
    ``reject_reason`` (null for valid rows).
    """
    kind = F.lower(F.trim(F.col("txn_type")))
    reason = (F.when(~kind.isin(*TXN_TYPES) | kind.isNull(), F.lit("unknown transaction type"))
              .when(F.col("txn_amount").isNull(), F.lit("missing amount")))
    signed = F.when(kind == "deposit", F.col("txn_amount").cast("long")).otherwise(
        -F.col("txn_amount").cast("long"))
    return raw.select(
        "customer_id", "txn_date", kind.alias("txn_type"), "txn_amount",
        signed.alias("signed_amount"), reason.alias("reject_reason"),
        F.col("txn_type").alias("raw_txn_type"))


def valid_ledger(raw: DataFrame) -> DataFrame:
    """Valid ledger rows: customer_id, txn_date, txn_type, txn_amount, signed_amount.

    Repeated identical rows are separate transactions and all stay.
    """
    return (normalise_ledger(raw).filter(F.col("reject_reason").isNull())
            .select("customer_id", "txn_date", "txn_type", "txn_amount", "signed_amount"))


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return valid_ledger(read_table(spark, root, "customer_transactions"))


def bank_ingest_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean ledger and its quarantine for ``root``; return the clean table.

    Both outputs are whole-table overwrites, so a rerun after a failure writes
    the same tables with no duplicate rows.
    """
    checked = normalise_ledger(read_table(spark, root, "customer_transactions"))
    quarantine = checked.filter(F.col("reject_reason").isNotNull()).select(
        "customer_id", "txn_date", F.col("raw_txn_type").alias("txn_type"), "txn_amount",
        "reject_reason")
    write_and_read(spark, quarantine, output_path(spark, root, "ledger_quarantine"))
    clean = checked.filter(F.col("reject_reason").isNull()).select(
        "customer_id", "txn_date", "txn_type", "txn_amount", "signed_amount")
    return write_and_read(spark, clean, output_path(spark, root, "ledger"))


def bank_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """Number and total (unsigned) amount of valid transactions per type."""
    return _ledger(spark, root).groupBy("txn_type").agg(
        F.count("*").alias("txn_count"), F.sum("txn_amount").cast("long").alias("total_amount"))


def bank_deposit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean deposit count and mean deposit total across customers with deposits."""
    per = (_ledger(spark, root).filter(F.col("txn_type") == "deposit")
           .groupBy("customer_id")
           .agg(F.count("*").alias("n"), F.sum("txn_amount").alias("total")))
    agg = per.agg(F.count("*").alias("customers"), F.sum("n").alias("n"),
                  F.sum("total").alias("total"))
    return agg.select(
        "customers",
        ratio_half_up(F.col("n"), F.col("customers"), 1).alias("avg_deposit_count"),
        ratio_half_up(F.col("total"), F.col("customers"), 1).alias("avg_deposit_total"))


def bank_active_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Customers per month with at least 2 deposits and 1 purchase or withdrawal."""
    per = (_ledger(spark, root).withColumn("month_start", F.trunc("txn_date", "month"))
           .groupBy("month_start", "customer_id")
           .agg(F.count_if(F.col("txn_type") == "deposit").alias("dep"),
                F.count_if(F.col("txn_type") != "deposit").alias("out")))
    return per.groupBy("month_start").agg(
        F.count_if((F.col("dep") >= 2) & (F.col("out") >= 1)).alias("active_customers"))


def bank_active_transactions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month, transactions made by customers with more than one transaction that month."""
    per = (_ledger(spark, root).withColumn("month_start", F.trunc("txn_date", "month"))
           .groupBy("month_start", "customer_id").agg(F.count("*").alias("n")))
    return per.groupBy("month_start").agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long")
        .alias("transactions"),
        F.count_if(F.col("n") > 1).alias("customers"))


def bank_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Every valid ledger row with the customer's end-of-day running balance."""
    return running_balance(_ledger(spark, root), "customer_id", "txn_date", "signed_amount")


def bank_balance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Min, max and per-row mean of each customer's running balance.

    Computed from end-of-day balances weighted by the day's row count, so no
    row-level join is needed.
    """
    days = daily_running_balance(_ledger(spark, root), "customer_id", "txn_date", "signed_amount")
    per = days.groupBy("customer_id").agg(
        F.min("running_balance").alias("min_balance"),
        F.max("running_balance").alias("max_balance"),
        F.sum(F.col("running_balance") * F.col("rows")).alias("__s"), F.sum("rows").alias("__n"))
    return per.select("customer_id", F.col("min_balance").cast("long").alias("min_balance"),
                      F.col("max_balance").cast("long").alias("max_balance"),
                      ratio_half_up(F.col("__s"), F.col("__n"), 1).alias("avg_balance"))


def bank_monthly_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Net signed flow per customer and month with transactions (not carried over)."""
    return (_ledger(spark, root).withColumn("month_start", F.trunc("txn_date", "month"))
            .groupBy("customer_id", "month_start")
            .agg(F.sum("signed_amount").cast("long").alias("net_flow")))


def bank_monthly_closing_balance(spark: SparkSession, root: str) -> DataFrame:
    """Closing balance of every month from a customer's first month to the ledger's last."""
    return monthly_closing(_ledger(spark, root), "customer_id", "txn_date", "signed_amount")


def bank_balance_growth(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers whose last closing balance beats the first by over 5% of its size."""
    closing = bank_monthly_closing_balance(spark, root)
    per = closing.groupBy("customer_id").agg(
        F.min_by("closing_balance", "month_start").alias("first"),
        F.max_by("closing_balance", "month_start").alias("last"))
    # last > first + 0.05 * |first|  <=>  20 * last > 20 * first + |first|  (exact)
    grows = (F.lit(20) * F.col("last")) > (F.lit(20) * F.col("first") + F.abs(F.col("first")))
    agg = per.agg(F.count("*").alias("customers"), F.count_if(grows).alias("growing_customers"))
    return agg.withColumn("growing_pct", pct_half_up(F.col("growing_customers"), F.col("customers"), 1))


# ---------------------------------------------------------------- daily calendar jobs

def _daily_closing(spark: SparkSession, root: str) -> DataFrame:
    """(customer_id, day, flow, closing) for every day a customer exists."""
    flows = daily_flows(_ledger(spark, root), "customer_id", "txn_date", "signed_amount")
    last_day = flows.agg(F.max("txn_date")).scalar()
    return closing_calendar(flows, "customer_id", "txn_date", last_day)


def _ledger_months(spark: SparkSession, root: str) -> DataFrame:
    led = _ledger(spark, root)
    bounds = led.agg(F.trunc(F.min("txn_date"), "month").alias("a"),
                     F.trunc(F.max("txn_date"), "month").alias("b"))
    return bounds.select(F.explode(
        F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))


def bank_allocation_options(spark: SparkSession, root: str) -> DataFrame:
    """Monthly storage under three policies: last month-end, trailing 30-day mean, real time.

    Per customer-day the closing balance comes from a running window; the
    trailing mean is a 30-row window over the daily calendar (days before a
    customer exists count as zero, hence the fixed divisor 30).
    """
    daily = _daily_closing(spark, root)
    w = Window.partitionBy("customer_id").orderBy("day")
    trailing = F.sum("closing").over(w.rowsBetween(-30, -1))
    daily = (daily.withColumn("avg30", F.coalesce(trailing, F.lit(0)).cast("double") / F.lit(30.0))
             .withColumn("month_start", F.trunc("day", "month")))
    per_month = daily.groupBy("customer_id", "month_start").agg(
        F.max(F.greatest(F.col("avg30"), F.lit(0.0))).alias("avg30_peak"),
        F.max(F.greatest(F.col("closing"), F.lit(0))).alias("realtime_peak"),
        F.max_by("closing", "day").alias("month_end_closing"))
    # month-end policy provisions last month's closing balance for this month
    prev = (per_month.select(
        "customer_id",
        F.add_months("month_start", 1).alias("month_start"),
        F.greatest(F.col("month_end_closing"), F.lit(0)).alias("prev_end")))
    months = _ledger_months(spark, root)
    end_opt = prev.groupBy("month_start").agg(F.sum("prev_end").alias("month_end_option"))
    rest = per_month.groupBy("month_start").agg(
        F.sum("avg30_peak").alias("avg30_option"),
        F.sum("realtime_peak").alias("realtime_option"))
    return (months.join(end_opt, "month_start", "left").join(rest, "month_start", "left")
            .select("month_start",
                    F.coalesce("month_end_option", F.lit(0)).cast("long").alias("month_end_option"),
                    F.coalesce("avg30_option", F.lit(0.0)).cast("double").alias("avg30_option"),
                    F.coalesce("realtime_option", F.lit(0)).cast("long").alias("realtime_option")))


def interest_by_month(flows: DataFrame, last_day: F.Column, daily_rate: float) -> DataFrame:
    """Interest that each customer's positive balance earns, in the months from the first flow through ``last_day``.

    ``flows`` has one row per customer_id and txn_date. Between two of them a balance
    grows by a fixed power of the rate, so a customer's days with transactions and
    first days of months are gone through once, in order, and idle days cost nothing.
    ``simple`` interest is never added to the balance, ``compound`` interest is daily.
    """
    def entry(day: F.Column, opens_month: bool, flow: F.Column) -> F.Column:
        # Of one day's entries the month's opening comes first.
        return F.struct(day.alias("day"), F.lit(not opens_month).alias("moves"), flow.cast("double").alias("flow"))

    own = flows.groupBy("customer_id").agg(
        F.trunc(F.min("txn_date"), "month").alias("first_month"),
        F.collect_list(entry(F.col("txn_date"), False, F.col("flow"))).alias("moves")).withColumn("last_day", last_day)
    second = F.add_months("first_month", 1)
    months = F.when(second <= F.col("last_day"), F.sequence(second, F.col("last_day"), F.expr("INTERVAL 1 MONTH"))).otherwise(F.array())
    openings = F.transform(months, lambda month: entry(month, True, F.lit(0)))
    own = own.withColumn("entries", F.sort_array(F.concat("moves", openings)))
    until = F.transform("entries", lambda e, i: F.struct(
        e["moves"].alias("moves"), e["flow"].alias("flow"), F.datediff(
            F.coalesce(F.get("entries", i + 1)["day"], F.date_add("last_day", 1)), e["day"]).alias("days")))

    def state(plain: F.Column, grown: F.Column, simple: F.Column, compound: F.Column, done: F.Column) -> F.Column:
        return F.struct(plain.alias("plain"), grown.alias("grown"), simple.alias("simple"),
                        compound.alias("compound"), done.alias("done"))

    def with_month(so_far: F.Column) -> F.Column:
        return F.concat(so_far["done"], F.array(F.struct(so_far["simple"].alias("simple"), so_far["compound"].alias("compound"))))

    def go_on(so_far: F.Column, e: F.Column) -> F.Column:
        plain, grown = so_far["plain"] + e["flow"], so_far["grown"] + e["flow"]
        simple = F.greatest(plain, F.lit(0.0)) * e["days"] * daily_rate
        compound = F.greatest(grown, F.lit(0.0)) * F.expm1(e["days"] * math.log1p(daily_rate))
        return state(plain, grown + compound, F.when(e["moves"], so_far["simple"]).otherwise(0.0) + simple,
                     F.when(e["moves"], so_far["compound"]).otherwise(0.0) + compound,
                     F.when(e["moves"], so_far["done"]).otherwise(with_month(so_far)))

    zero = F.lit(0.0)
    start = state(zero, zero, zero, zero, F.array().cast("array<struct<simple:double,compound:double>>"))
    earned = own.select("customer_id", "first_month", F.posexplode(F.aggregate(until, start, go_on, with_month)))
    return earned.select("customer_id", F.expr("add_months(first_month, pos)").alias("month_start"), "col.*")


def bank_daily_interest(spark: SparkSession, root: str, rate: float = 0.06) -> DataFrame:
    """Monthly simple and daily-compounded interest on positive balances."""
    flows = daily_flows(_ledger(spark, root), "customer_id", "txn_date", "signed_amount")
    earned = interest_by_month(flows, flows.agg(F.max("txn_date")).scalar(), rate / 365)
    # The first customer's first month starts the ledger, and all customers go on to its end.
    return earned.groupBy("month_start").agg(
        F.sum("simple").alias("simple_interest"), F.sum("compound").alias("compound_interest"))


# ---------------------------------------------------------------- nodes

def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_nodes")


def _closed_stints(spark: SparkSession, root: str) -> DataFrame:
    return (_nodes(spark, root).filter(F.col("end_date") != F.lit(OPEN_END))
            .withColumn("days", F.datediff("end_date", "start_date")))


def bank_node_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct (region, node) pairs in the allocation table."""
    return _nodes(spark, root).agg(F.count_distinct("region_id", "node_id").alias("nodes"))


def bank_region_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct nodes seen in each region."""
    return _nodes(spark, root).groupBy("region_id").agg(F.count_distinct("node_id").alias("nodes"))


def bank_region_customers(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct customers with a stint in each region."""
    return _nodes(spark, root).groupBy("region_id").agg(
        F.count_distinct("customer_id").alias("customers"))


def bank_stint_days(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean length of closed stints, each stint separately."""
    agg = _closed_stints(spark, root).agg(F.count("*").alias("closed_stints"),
                                          F.sum("days").alias("__s"))
    return agg.select("closed_stints",
                      ratio_half_up(F.col("__s"), F.col("closed_stints"), 1).alias("avg_days"))


def merged_stays(nodes: DataFrame) -> DataFrame:
    """Collapse runs of consecutive stints on the same (region, node) into stays.

    Gaps-and-islands: a new stay starts where the node differs from the
    previous stint's; a running count of starts numbers the stays.
    """
    w = Window.partitionBy("customer_id").orderBy("start_date", "end_date")
    prev_region = F.lag("region_id").over(w)
    prev_node = F.lag("node_id").over(w)
    starts = nodes.withColumn(
        "__new", F.when(prev_node.isNull() | (prev_node != F.col("node_id"))
                        | (prev_region != F.col("region_id")), 1).otherwise(0))
    numbered = starts.withColumn(
        "stay", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("customer_id", "stay", "region_id", "node_id").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))


def bank_stint_days_merged(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean length of closed stays after merging same-node runs."""
    stays = merged_stays(_nodes(spark, root))
    closed = stays.filter(F.col("end_date") != F.lit(OPEN_END)).withColumn(
        "days", F.datediff("end_date", "start_date"))
    agg = closed.agg(F.count("*").alias("stays"), F.sum("days").alias("__s"))
    return agg.select("stays", ratio_half_up(F.col("__s"), F.col("stays"), 1).alias("avg_days"))


def bank_stint_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated 50th, 80th and 95th percentile of closed stint days per region.

    Days are reduced to (region, days, count) first so the exact percentile
    buffers distinct lengths only.
    """
    counts = _closed_stints(spark, root).groupBy("region_id", "days").agg(F.count("*").alias("n"))
    q = F.percentile(F.col("days"), [0.5, 0.8, 0.95], F.col("n"))
    return counts.groupBy("region_id").agg(q.alias("q")).select(
        "region_id", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p80_days"),
        F.col("q")[2].alias("p95_days"))


def bank_stint_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate (observed-value) percentiles of closed stint days per region."""
    q = F.percentile_approx("days", [0.5, 0.8, 0.95], 10_000)
    return _closed_stints(spark, root).groupBy("region_id").agg(q.alias("q")).select(
        "region_id", F.col("q")[0].cast("int").alias("p50_days"),
        F.col("q")[1].cast("int").alias("p80_days"), F.col("q")[2].cast("int").alias("p95_days"))


def bank_node_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Each node's highest and last load of every month, from the balances of the customers on it.

    A load changes only when a customer comes, goes or has another balance.
    These changes are summed by node and day and added up in order, so nothing
    is repeated for days without changes. A customer's balances meet their
    stints; both are at most one row a day, however many transactions there are.
    """
    ledger = _ledger(spark, root)
    first_day, last_day = (ledger.agg(bound("txn_date")).scalar() for bound in (F.min, F.max))
    in_order = Window.partitionBy("customer_id").orderBy("txn_date")
    held = daily_running_balance(ledger, "customer_id", "txn_date", "signed_amount").select(
        "customer_id", F.col("txn_date").alias("since"), F.lead("txn_date").over(in_order).alias("until"),
        F.greatest("running_balance", F.lit(0)).alias("data")).filter("data > 0")
    # Of overlapping stints on one node, the later only counts from where the earlier ends.
    nodes = _nodes(spark, root)
    earlier = (Window.partitionBy("customer_id", "region_id", "node_id").orderBy("start_date", "end_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    free_from = F.date_add(F.max("end_date").over(earlier), 1)
    stints = (nodes.withColumn("start_date", F.greatest("start_date", free_from))
              .filter("start_date <= end_date").withColumn("left", F.date_add("end_date", 1)))
    loads = stints.join(held, "customer_id").select(
        "region_id", "node_id", "data", F.greatest("since", "start_date").alias("comes"),
        F.least("until", "left").alias("goes")).filter("comes < goes")
    changes = loads.select("region_id", "node_id", F.inline(F.array(
        F.struct(F.col("comes").alias("day"), F.col("data").alias("change")),
        F.struct(F.col("goes").alias("day"), (-F.col("data")).alias("change"))))).filter(F.col("day") <= last_day)
    months = F.explode(F.sequence(F.trunc(first_day, "month"), last_day, F.expr("INTERVAL 1 MONTH")))
    month_starts = nodes.select("region_id", "node_id").distinct().select("region_id", "node_id", months.alias("day")).select(
        "region_id", "node_id", F.greatest("day", first_day).alias("day"), F.lit(0).cast("long").alias("change"))
    by_day = changes.union(month_starts).groupBy("region_id", "node_id", "day").agg(F.sum("change").alias("change"))
    load = F.sum("change").over(Window.partitionBy("region_id", "node_id").orderBy("day"))
    return (by_day.withColumn("load", load)
            .groupBy("region_id", "node_id", F.trunc("day", "month").alias("month_start")).agg(
                F.max("load").alias("peak_load"), F.min_by("day", F.struct(-F.col("load"), "day")).alias("peak_day"),
                F.max_by("load", "day").alias("closing_load")))
