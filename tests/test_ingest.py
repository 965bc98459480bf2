"""Ingest jobs: clean plus quarantined rows account for every input row, and
rerunning writes the same table."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casebook.plans import banking, clickstream, delivery, interests, retail, subscriptions, weekly
from casebook.sources.storage import output_path, read_latest, write_and_read
from casebook.sources.tables import read_table
from tests.conftest import dataset

CASES = [
    # job, raw table, quarantine table, input rows counted distinct?
    (banking.bank_ingest_ledger, "customer_transactions", "ledger_quarantine", False),
    (clickstream.click_ingest_events, "site_events", "event_quarantine", True),
    (interests.interest_ingest, "interest_metrics", "interest_quarantine", True),
    (subscriptions.subs_ingest_changes, "subscriptions", "subscription_quarantine", True),
    (weekly.weekly_clean, "weekly_sales", "weekly_quarantine", True),
    (delivery.delivery_clean_lines, "pizza_orders", "line_quarantine", False),
    (delivery.delivery_clean_runs, "runner_orders", "run_quarantine", True),
]


@pytest.mark.parametrize("job, table, quarantine, distinct", CASES)
def test_rows_accounted_for_and_rerun_is_idempotent(spark, job, table, quarantine, distinct):
    root = dataset("odd")
    if not os.path.isdir(root):
        root = dataset("sf0.001")
    raw = read_table(spark, root, table)
    expected = raw.distinct().count() if distinct else raw.count()
    first = job(spark, root).count()
    rejected = read_latest(spark, output_path(spark, root, quarantine)).count()
    assert first + rejected == expected
    assert job(spark, root).count() == first


def test_enriched_lines_keep_every_row(spark):
    root = dataset("odd") if os.path.isdir(dataset("odd")) else dataset("sf0.001")
    raw = read_table(spark, root, "basket_lines").count()
    assert retail.retail_ingest_lines(spark, root).count() == raw
    assert retail.retail_ingest_lines(spark, root).count() == raw


def test_failed_write_leaves_the_previous_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_and_read(spark, spark.range(5), path)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        write_and_read(spark, broken, path)
    assert read_latest(spark, path).count() == 5
