"""Streaming versions of the ledger, visit-summary and hourly-traffic jobs.

Each reads its raw table as an append-only file stream and maintains a keyed
result table with :mod:`casebook.streaming.incremental`; the final result
equals the batch job over the whole table, whatever the batch boundaries,
arrival order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.plans.banking import normalise_ledger
from casebook.plans.clickstream import CART_ADD, PURCHASE, visit_summary
from casebook.sources.tables import read_table, stream_table
from casebook.streaming.incremental import IncrementalJob, run_to_completion


def bank_running_balance_stream(spark: SparkSession, root: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Current balance, last transaction date and count per customer, kept up to date."""

    def split(batch: DataFrame):
        checked = normalise_ledger(batch)
        good = checked.filter(F.col("reject_reason").isNull()).select(
            "customer_id", F.col("signed_amount").cast("long").alias("balance"),
            F.col("txn_date").alias("last_txn_date"), F.lit(1).cast("long").alias("txn_count"))
        bad = checked.filter(F.col("reject_reason").isNotNull()).select(
            "customer_id", "txn_date", F.col("raw_txn_type").alias("txn_type"), "txn_amount",
            "reject_reason")
        return good, bad

    def combine(entries: DataFrame) -> DataFrame:
        # repeated ledger rows are separate transactions and all count
        return entries.groupBy("customer_id").agg(
            F.sum("balance").alias("balance"), F.max("last_txn_date").alias("last_txn_date"),
            F.sum("txn_count").alias("txn_count"))

    job = IncrementalJob("ledger_balances", 2, split, combine, lambda balances: balances)
    stream = stream_table(spark, root, "customer_transactions", max_files_per_trigger)
    return run_to_completion(spark, job, stream, root)


def click_visit_summary_stream(spark: SparkSession, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-visit summary, maintained as events stream in (late and repeated ones too)."""
    pages = read_table(spark, root, "page_hierarchy")
    campaigns = read_table(spark, root, "campaigns")

    job = IncrementalJob("visit_summary", 2, lambda batch: (batch, None), DataFrame.distinct,
                         lambda events: visit_summary(events, pages, campaigns))
    stream = stream_table(spark, root, "site_events", max_files_per_trigger)
    return run_to_completion(spark, job, stream, root)


def click_hourly_events_stream(spark: SparkSession, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct events and visits per event-time hour and type; late rows count in their hour."""

    def split(batch: DataFrame):
        # date_trunc would pass through the session's time zone
        hour = F.expr("event_time - make_dt_interval(0, 0, minute(event_time), extract(second from event_time))")
        return batch.withColumn("window_start", hour), None

    def result(events: DataFrame) -> DataFrame:
        return events.groupBy("window_start", "event_type").agg(
            F.count("*").alias("events"), F.count_distinct("visit_id").alias("visits"))

    job = IncrementalJob("hourly_events", 2, split, DataFrame.distinct, result)
    stream = stream_table(spark, root, "site_events", max_files_per_trigger)
    return run_to_completion(spark, job, stream, root)


def click_open_carts_stream(spark: SparkSession, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """What each registered user has put in the cart since their last purchase, with any of their browsers.

    Only cart adds after their own browser's last purchase are kept, and that
    purchase's time, so the table doesn't grow with carts that were bought.
    """
    added, bought = F.col("event_type") == CART_ADD, F.col("event_type") == PURCHASE

    def still_open(adds: DataFrame, purchases: DataFrame, key: str) -> DataFrame:
        last = purchases.groupBy(key).agg(F.max("event_time").alias("last_purchase"))
        return (adds.join(last, key, "left").filter("last_purchase IS NULL OR event_time > last_purchase")
                .drop("last_purchase"))

    def combine(entries: DataFrame) -> DataFrame:
        purchases = entries.filter(bought).groupBy("cookie_id", "event_type").agg(F.max("event_time").alias("event_time"))
        return still_open(entries.filter(added).distinct(), purchases, "cookie_id").unionByName(
            purchases, allowMissingColumns=True)

    def result(entries: DataFrame) -> DataFrame:
        owners = read_table(spark, root, "users").select("user_id", "cookie_id").distinct()
        products = read_table(spark, root, "page_hierarchy").filter("product_id IS NOT NULL").select(
            "page_id", F.col("page_name").alias("product_name"))
        owned = entries.join(owners, "cookie_id")
        carts = still_open(owned.filter(added), owned.filter(bought), "user_id").join(products, "page_id")
        return carts.groupBy("user_id", "page_id", "product_name").agg(
            F.count("*").alias("adds"), F.max("event_time").alias("last_added"))

    job = IncrementalJob("open_carts", 1, lambda batch: (batch.filter(added | bought), None), combine, result)
    stream = stream_table(spark, root, "site_events", max_files_per_trigger)
    return run_to_completion(spark, job, stream, root)
