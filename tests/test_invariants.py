"""Laws the analyses must satisfy on the generated data."""

from __future__ import annotations

from pyspark.sql import functions as F

from casebook.plans import banking, clickstream, retail, subscriptions, weekly
from casebook.sources.tables import read_table
from tests.compare import same_rows
from tests.conftest import dataset

ROOT = "sf0.01"


def test_shares_total_one_hundred(spark):
    root = dataset(ROOT)
    per_year = weekly.weekly_demographic_share(spark, root).groupBy("calendar_year").agg(
        F.sum("pct").alias("t"), F.count("*").alias("n")).collect()
    for r in per_year:
        assert abs(r.t - 100) <= 0.005 * r.n + 1e-9
    shares = retail.retail_product_share(spark, root).groupBy("segment_id").agg(
        F.sum("pct").alias("t"), F.count("*").alias("n")).collect()
    for r in shares:
        assert abs(r.t - 100) <= 0.005 * r.n + 1e-9


def test_last_closing_balance_is_the_signed_sum(spark):
    root = dataset(ROOT)
    closing = banking.bank_monthly_closing_balance(spark, root)
    last = {r.customer_id: r.c for r in closing.groupBy("customer_id").agg(
        F.max_by("closing_balance", "month_start").alias("c")).collect()}
    ledger = banking.valid_ledger(read_table(spark, root, "customer_transactions"))
    total = {r.customer_id: r.s for r in ledger.groupBy("customer_id").agg(
        F.sum("signed_amount").alias("s")).collect()}
    assert last == total


def test_cart_adds_split_into_purchased_and_abandoned(spark):
    funnel = clickstream.click_product_funnel(spark, dataset(ROOT)).collect()
    assert funnel and all(r.cart_adds == r.purchased + r.abandoned for r in funnel)


def test_full_billing_stops_at_churn(spark):
    root = dataset(ROOT)
    pays = subscriptions.subs_payments_asked(spark, root)
    churn = (read_table(spark, root, "subscriptions").filter("plan_id = 4")
             .groupBy("customer_id").agg(F.min("start_date").alias("churned")))
    late = pays.join(churn, "customer_id").filter(F.col("payment_date") >= F.col("churned"))
    assert late.count() == 0
    assert pays.filter(F.col("payment_date") > F.lit("2020-12-31")).count() == 0


def test_partition_count_changes_nothing(spark):
    root = dataset("sf0.001")
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append([tuple(r) for r in retail.retail_top_triple(spark, root).collect()]
                       + [tuple(r) for r in banking.bank_allocation_options(spark, root).collect()])
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert same_rows(results[0], results[1]) is None
