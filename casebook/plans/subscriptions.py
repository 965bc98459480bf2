"""Subscription analytics over a plan-change log.

``subscriptions`` has one row per plan change (customer, plan, start date).
Plans: 0 trial, 1 basic monthly, 2 pro monthly, 3 pro annual, 4 churn. Exact
repeats are one change. A customer's changes are ordered by start date, then
plan id.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.rounding import pct_half_up, ratio_half_up
from casebook.operators.sequential import scan_groups
from casebook.sources.storage import output_path, write_and_read
from casebook.sources.tables import read_table

# The fixed plan catalogue: id, name, price (churn has no price).
PLANS = [
    (0, "trial", "0.00"),
    (1, "basic monthly", "9.90"),
    (2, "pro monthly", "19.90"),
    (3, "pro annual", "199.00"),
    (4, "churn", None),
]
PAID_PLANS = (1, 2, 3)
PRICE = "decimal(5,2)"


def plan_name(plan: F.Column) -> F.Column:
    """Plan name of a plan id; null for unknown ids."""
    expr = F.lit(None).cast("string")
    for pid, name, _ in reversed(PLANS):
        expr = F.when(plan == pid, F.lit(name)).otherwise(expr)
    return expr


def plan_price(plan: F.Column) -> F.Column:
    """Plan price as decimal(5,2); null for churn and unknown ids."""
    expr = F.lit(None).cast(PRICE)
    for pid, _, price in reversed(PLANS):
        if price is not None:
            expr = F.when(plan == pid, F.lit(price).cast(PRICE)).otherwise(expr)
    return expr


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscriptions")


def _changes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct change rows."""
    return _raw(spark, root).distinct()


def _ordered() -> Window:
    return Window.partitionBy("customer_id").orderBy("start_date", "plan_id")


def subs_ingest_changes(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean change table (and quarantine of unknown plans); return it."""
    rows = _changes(spark, root)
    known = F.col("plan_id").isin(*[p[0] for p in PLANS])
    write_and_read(spark, rows.filter(~known | F.col("plan_id").isNull())
                   .withColumn("reject_reason", F.lit("unknown plan id")),
                   output_path(spark, root, "subscription_quarantine"))
    clean = rows.filter(known).select(
        "customer_id", "plan_id", "start_date",
        plan_name(F.col("plan_id")).alias("plan_name"),
        plan_price(F.col("plan_id")).alias("price"),
        F.row_number().over(_ordered()).cast("int").alias("change_order"))
    return write_and_read(spark, clean, output_path(spark, root, "subscription_changes"))


def subs_customers(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct customers in the change log."""
    return _raw(spark, root).agg(F.count_distinct("customer_id").alias("customers"))


def subs_trials_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Trial starts per calendar month."""
    return (_changes(spark, root).filter(F.col("plan_id") == 0)
            .groupBy(F.trunc("start_date", "month").alias("month_start"))
            .agg(F.count("*").alias("trials")))


def subs_plan_events_since(spark: SparkSession, root: str,
                           since: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Plan changes starting on or after ``since``, per plan."""
    return (_changes(spark, root).filter(F.col("start_date") >= F.lit(since))
            .groupBy("plan_id").agg(F.count("*").alias("events"))
            .select("plan_id", plan_name(F.col("plan_id")).alias("plan_name"), "events"))


def _share_row(df: DataFrame, flag: F.Column, name: str, digits: int) -> DataFrame:
    """One row: customers, customers with ``flag`` on some row, and their share."""
    per = df.groupBy("customer_id").agg(F.max(flag.cast("int")).alias("__f"))
    agg = per.agg(F.count("*").alias("customers"),
                  F.count_if(F.col("__f") == 1).alias(name))
    return agg.withColumn(f"{name}_pct", pct_half_up(F.col(name), F.col("customers"), digits))


def subs_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    """Customers, customers who churned, and the churn share (1 place)."""
    out = _share_row(_raw(spark, root), F.col("plan_id") == 4, "churned", 1)
    return out.select("customers", "churned", "churned_pct").withColumnRenamed(
        "churned_pct", "churn_pct")


def subs_never_paid(spark: SparkSession, root: str) -> DataFrame:
    """Customers with no paid plan ever, and their share (whole number)."""
    per = _raw(spark, root).groupBy("customer_id").agg(
        F.max(F.col("plan_id").isin(*PAID_PLANS).cast("int")).alias("paid"))
    agg = per.agg(F.count("*").alias("customers"),
                  F.count_if(F.col("paid") == 0).alias("never_paid"))
    return agg.withColumn("never_paid_pct", pct_half_up(F.col("never_paid"), F.col("customers"), 0))


def _with_next(df: DataFrame) -> DataFrame:
    return df.withColumn("next_plan", F.lead("plan_id").over(_ordered()))


def subs_trial_churn(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose trial is immediately followed by churn, and their share."""
    moved = _with_next(_changes(spark, root))
    out = _share_row(moved, (F.col("plan_id") == 0) & (F.col("next_plan") == 4),
                     "trial_churned", 0)
    return out.withColumnRenamed("trial_churned_pct", "trial_churn_pct")


def subs_post_trial_mix(spark: SparkSession, root: str) -> DataFrame:
    """Plan taken straight after the trial: customers and share of all customers."""
    rows = _changes(spark, root)
    total = rows.agg(F.count_distinct("customer_id")).scalar()
    moves = (_with_next(rows).filter((F.col("plan_id") == 0) & F.col("next_plan").isNotNull())
             .groupBy(F.col("next_plan").alias("plan_id"))
             .agg(F.count_distinct("customer_id").alias("customers")))
    return moves.withColumn("pct", pct_half_up(F.col("customers"), total, 2))


def subs_mix_at_date(spark: SparkSession, root: str,
                     as_of: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Customers per current plan at ``as_of`` (latest change by then), with shares."""
    rows = _changes(spark, root).filter(F.col("start_date") <= F.lit(as_of))
    current = rows.groupBy("customer_id").agg(
        F.max_by("plan_id", F.struct("start_date", "plan_id")).alias("plan_id"))
    total = current.agg(F.count("*")).scalar()
    per = current.groupBy("plan_id").agg(F.count("*").alias("customers"))
    return per.withColumn("pct", pct_half_up(F.col("customers"), total, 1))


def subs_annual_upgrades(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Customers starting the annual plan within ``year``."""
    return (_raw(spark, root)
            .filter((F.col("plan_id") == 3) & (F.year("start_date") == year))
            .agg(F.count_distinct("customer_id").alias("customers")))


def _days_to_annual(spark: SparkSession, root: str) -> DataFrame:
    per = _raw(spark, root).groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == 0, F.col("start_date"))).alias("trial"),
        F.min(F.when(F.col("plan_id") == 3, F.col("start_date"))).alias("annual"))
    return (per.filter(F.col("trial").isNotNull() & F.col("annual").isNotNull())
            .withColumn("days", F.datediff("annual", "trial")))


def subs_days_to_annual(spark: SparkSession, root: str) -> DataFrame:
    """Mean days from trial start to first annual plan, half up to a whole number."""
    agg = _days_to_annual(spark, root).agg(F.count("*").alias("customers"),
                                           F.sum("days").alias("__s"))
    return agg.select("customers", ratio_half_up(F.col("__s"), F.col("customers"), 0).alias("avg_days"))


def subs_upgrade_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Customers per 30-day bucket of days from trial to annual plan."""
    b = F.floor(F.col("days") / 30).cast("long")
    return (_days_to_annual(spark, root).withColumn("bucket", b)
            .groupBy("bucket").agg(F.count("*").alias("customers"))
            .select("bucket",
                    F.format_string("%d - %d days", F.col("bucket") * 30,
                                    F.col("bucket") * 30 + 29).alias("bucket_label"),
                    "customers"))


def subs_downgrades(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Customers with a basic-monthly change in ``year`` right after pro monthly."""
    rows = _changes(spark, root).withColumn("prev_plan", F.lag("plan_id").over(_ordered()))
    hit = rows.filter((F.col("plan_id") == 1) & (F.col("prev_plan") == 2)
                      & (F.year("start_date") == year))
    return hit.agg(F.count_distinct("customer_id").alias("customers"))


# ---------------------------------------------------------------- payments

def _monthly_dates(start: F.Column, end: F.Column, step_months: int = 1) -> F.Column:
    """add_months(start, k * step) for k = 0, 1, ... while <= end (empty if start > end)."""
    span = F.floor(F.months_between(end, start) / step_months).cast("int") + 1
    dates = F.transform(F.sequence(F.lit(0), F.greatest(span, F.lit(0))),
                        lambda k: F.add_months(start, k * step_months))
    return F.when(start <= end, F.filter(dates, lambda d: d <= end)).otherwise(
        F.array().cast("array<date>"))


def simple_payments(changes: DataFrame, year_end: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Payments under the simplified rules: monthly plans bill monthly until the next
    annual or churn change (inclusive) or the year end; anything else bills once."""
    paid = changes.filter(F.col("plan_id") != 0)
    w = _ordered()
    nxt_plan = F.lead("plan_id").over(w)
    nxt_date = F.lead("start_date").over(w)
    monthly = F.col("plan_id").isin(1, 2)
    end = (F.when(monthly & nxt_plan.isNull(), F.lit(year_end))
           .when(monthly & nxt_plan.isin(3, 4), nxt_date)
           .otherwise(F.col("start_date")))
    rows = paid.withColumn("end", end).filter(F.col("plan_id").isin(*PAID_PLANS))
    pays = rows.select(
        "customer_id", "plan_id",
        F.explode(_monthly_dates(F.col("start_date"), F.col("end"))).alias("payment_date"))
    order = Window.partitionBy("customer_id").orderBy("payment_date")
    return pays.select(
        "customer_id", "plan_id", plan_name(F.col("plan_id")).alias("plan_name"),
        plan_price(F.col("plan_id")).alias("amount"), "payment_date",
        F.dense_rank().over(order).cast("int").alias("payment_order"))


def subs_payments(spark: SparkSession, root: str) -> DataFrame:
    """Write the 2020 payments table under the simplified rules and return it."""
    pays = simple_payments(_changes(spark, root))
    return write_and_read(spark, pays, output_path(spark, root, "payments_simple"))


def _add_months(d: dt.date, n: int) -> dt.date:
    """``d`` plus ``n`` months, the day clipped to the month's end."""
    m = d.month - 1 + n
    y, m = d.year + m // 12, m % 12 + 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def billing_schedule(changes: list[tuple], cutoff: dt.date) -> list[tuple]:
    """Payments of one customer under the full billing rules.

    ``changes`` are (customer_id, plan_id, start_date) in (start_date, plan_id)
    order; returns (customer_id, plan_id, payment_date, amount) tuples.

    * Monthly plans bill on each monthly anniversary of their effective start,
      the annual plan on each yearly one, strictly before the next plan takes
      effect and no later than ``cutoff``.
    * Basic monthly to a pro plan takes effect at once; the first pro payment is
      reduced by the basic payment whose month covers that day.
    * Any other change from a paid plan (pro monthly to annual, downgrades,
      churn) takes effect on the current plan's first anniversary on or after
      the change day, so a paid period always runs out; churn then stops billing.
    * A change that comes before an earlier one has taken effect replaces it and
      is judged against the plan in force.
    """
    prices = {pid: (None if p is None else Decimal(p)) for pid, _, p in PLANS}
    segments: list[list] = []  # [customer, plan, effective start, basic-upgrade credit]
    for cust, plan, day in changes:
        while segments and segments[-1][2] > day:
            segments.pop()
        prev = segments[-1] if segments else None
        if prev is not None and prev[1] == plan and plan in PAID_PLANS:
            continue
        if prev is None or prev[1] not in PAID_PLANS:
            segments.append([cust, plan, day, False])
            continue
        if prev[1] == 1 and plan in (2, 3):
            segments.append([cust, plan, day, True])
            continue
        step = 12 if prev[1] == 3 else 1
        k = 0
        while _add_months(prev[2], k * step) < day:
            k += 1
        segments.append([cust, plan, _add_months(prev[2], k * step), False])

    out: list[tuple] = []
    basic_until = None  # end of the period that the last basic payment covers
    for i, (cust, plan, start, credit) in enumerate(segments):
        end = segments[i + 1][2] if i + 1 < len(segments) else None
        if plan not in PAID_PLANS:
            continue
        step = 12 if plan == 3 else 1
        k = 0
        while True:
            day = _add_months(start, k * step)
            if (end is not None and day >= end) or day > cutoff:
                break
            amount = prices[plan]
            if k == 0 and credit and basic_until is not None and day < basic_until:
                amount -= prices[1]
            out.append((cust, plan, day, amount))
            if plan == 1:
                basic_until = _add_months(start, k + 1)
            k += 1
    return out


def subs_payments_asked(spark: SparkSession, root: str,
                        cutoff: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Every payment under the full billing rules up to ``cutoff``, with its order.

    Each customer's few changes are replayed in order by
    :func:`billing_schedule` in one sequential scan per partition.
    """
    changes = (_changes(spark, root).filter(F.col("plan_id").isin(*[p[0] for p in PLANS]))
               .select("customer_id", "plan_id", "start_date"))
    pays = scan_groups(changes, "customer_id", ["start_date", "plan_id"],
                       lambda _, rows: billing_schedule(rows, cutoff),
                       "customer_id long, plan_id int, payment_date date, amount decimal(5,2)")
    order = Window.partitionBy("customer_id").orderBy("payment_date")
    return pays.select(
        "customer_id", "plan_id", plan_name(F.col("plan_id")).alias("plan_name"),
        F.col("amount").cast(PRICE).alias("amount"), "payment_date",
        F.row_number().over(order).cast("int").alias("payment_order"))


def subs_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month growth of new-plan revenue and of churn counts."""
    rows = _changes(spark, root).withColumn("month_start", F.trunc("start_date", "month"))
    per = rows.groupBy("month_start").agg(
        F.sum(F.coalesce(plan_price(F.col("plan_id")), F.lit(0).cast(PRICE))).cast("decimal(18,2)")
        .alias("revenue"),
        F.count_if(F.col("plan_id") == 4).alias("churns"))
    bounds = rows.agg(F.min("month_start").alias("a"), F.max("month_start").alias("b"))
    months = bounds.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    full = (months.join(per, "month_start", "left")
            .select("month_start",
                    F.coalesce("revenue", F.lit(0).cast("decimal(18,2)")).alias("revenue"),
                    F.coalesce("churns", F.lit(0)).cast("long").alias("churns")))
    w = Window.orderBy("month_start")
    return full.select(
        "month_start", "revenue", "churns",
        ratio_half_up(F.col("revenue"), F.lag("revenue").over(w), 3, scale_in=2).alias("revenue_growth"),
        ratio_half_up(F.col("churns"), F.lag("churns").over(w), 3).alias("churn_growth"))


# ---------------------------------------------------------------- plans held at month ends

def yearly_value(plan: F.Column) -> F.Column:
    """What a customer on a plan pays in a year; 0 on the trial, after leaving and before any plan."""
    payments = F.when(plan == 3, 1).otherwise(12)
    return F.coalesce(plan_price(plan) * payments, F.lit(0)).cast("decimal(18,2)")


def _month_end_plans(spark: SparkSession, root: str) -> DataFrame:
    """Customers' plans at the end of the months in which they changed, and at the end of the month before.

    Steps within a month leave one row, so however many changes a customer has,
    there are at most as many rows as months.
    """
    known = _raw(spark, root).filter(F.col("plan_id").isin(*[p[0] for p in PLANS]))
    ends = known.groupBy("customer_id", F.trunc("start_date", "month").alias("month_start")).agg(
        F.max_by("plan_id", F.struct("start_date", "plan_id")).alias("plan_id"))
    earlier = Window.partitionBy("customer_id").orderBy("month_start")
    return ends.withColumn("previous_plan", F.lag("plan_id").over(earlier))


def _months_until(last: F.Column) -> F.Column:
    """The row's month and those after it through ``last``, one row each."""
    return F.explode(F.sequence(F.col("month_start"), last, F.expr("INTERVAL 1 MONTH")))


def subs_recurring_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bridge of yearly recurring revenue: what new, growing, shrinking and leaving customers change.

    Each change of a customer's value is summed once, in its month. Opening and
    closing values are running totals of these sums, so customers aren't
    repeated for months in which nothing happens.
    """
    money = "decimal(18,2)"
    before, after = yearly_value(F.col("previous_plan")), yearly_value(F.col("plan_id"))
    moves = _month_end_plans(spark, root).select("month_start", before.alias("before"), after.alias("after"))
    before, after = F.col("before"), F.col("after")
    parts = {"new_value": F.when(before == 0, after),
             "expansion": F.when((before > 0) & (after > before), after - before),
             "contraction": F.when((after > 0) & (after < before), before - after),
             "churned": F.when(after == 0, before)}
    monthly = moves.groupBy("month_start").agg(
        *(F.coalesce(F.sum(value), F.lit(0)).cast(money).alias(name) for name, value in parts.items()),
        F.sum(after - before).alias("change"),
        F.sum((after > 0).cast("long") - (before > 0).cast("long")).alias("gained"))
    in_order = Window.orderBy("month_start")
    totals = monthly.withColumns({
        "closing": F.sum("change").over(in_order), "paying_customers": F.sum("gained").over(in_order),
        "until": F.coalesce(F.add_months(F.lead("month_start").over(in_order), -1), F.col("month_start"))})
    months = totals.select("*", _months_until(F.col("until")).alias("month"))

    def in_own_month(column: str) -> F.Column:
        return F.when(F.col("month") == F.col("month_start"), F.col(column)).otherwise(F.lit(0)).cast(money)

    return months.select(
        F.col("month").alias("month_start"), (F.col("closing") - in_own_month("change")).cast(money).alias("opening"),
        *(in_own_month(name).alias(name) for name in parts), F.col("closing").cast(money).alias("closing"),
        "paying_customers")


def subs_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new customers on a paid plan at the end of that and every later month.

    Customers who start and stop paying are counted by cohort and month; running
    totals of these counts fill the whole triangle.
    """
    def pays(column: str) -> F.Column:
        return F.coalesce(F.col(column).isin(*PAID_PLANS), F.lit(False)).cast("long")

    joined = F.min("month_start").over(Window.partitionBy("customer_id"))
    counts = (_month_end_plans(spark, root).withColumn("cohort_month", joined)
              .groupBy("cohort_month", "month_start").agg(
                  F.count("*").alias("changed"), F.sum(pays("plan_id") - pays("previous_plan")).alias("gained")))
    in_order = Window.partitionBy("cohort_month").orderBy("month_start")
    # A cohort's first month is the one in which all of it joined. There are few rows left, one for a cohort and month.
    spans = counts.select(
        "cohort_month", "month_start", F.first("changed").over(in_order).alias("cohort_customers"),
        F.sum("gained").over(in_order).alias("paying_customers"),
        F.coalesce(F.add_months(F.lead("month_start").over(in_order), -1),
                   F.max("month_start").over(Window.partitionBy())).alias("until"))
    months = spans.select("*", _months_until(F.col("until")).alias("month"))
    return months.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_no"),
        "cohort_customers", "paying_customers",
        (F.lit(100.0) * F.col("paying_customers") / F.col("cohort_customers")).alias("paying_pct"))


# ---------------------------------------------------------------- how long plans are kept

def subs_plan_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of each paid plan's customers who are still on it after any number of days.

    Stays that haven't ended count among those at risk for as long as they have
    lasted (the Kaplan-Meier estimate). Stays are counted by plan and length
    first, so what is added up in order has at most a row a day.
    """
    known = _changes(spark, root).filter(F.col("plan_id").isin(*[p[0] for p in PLANS]))
    last_day = known.agg(F.max("start_date")).scalar()
    moves = known.withColumn("previous", F.lag("plan_id").over(_ordered())).filter(
        F.col("previous").isNull() | (F.col("previous") != F.col("plan_id")))
    stays = moves.withColumn("left", F.lead("start_date").over(_ordered())).filter(F.col("plan_id").isin(*PAID_PLANS))
    lengths = stays.groupBy("plan_id", F.date_diff(F.coalesce("left", last_day), "start_date").alias("days")).agg(
        F.count("*").alias("stays"), F.count("left").alias("ended"))
    at_risk = F.sum("stays").over(Window.partitionBy("plan_id").orderBy(F.desc("days")))
    ends = lengths.withColumn("at_risk", at_risk).filter("ended > 0")
    remaining = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("plan_id").orderBy("days"))
    return ends.select("plan_id", "days", "at_risk", "ended", (100 * remaining).alias("survival_pct"))
