"""Streaming jobs equal their batch versions whatever the batch boundaries,
arrival order or restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from casebook.plans import banking, clickstream
from casebook.sources.storage import dataset_tag, shared_dir
from casebook.sources.tables import read_table
from casebook.streaming import jobs
from tests.compare import same_rows
from tests.conftest import dataset


def _split_copy(spark, src: str, dst: str, table: str, parts: int, first_parts: int | None = None):
    """Copy ``table`` into ``parts`` files under a folder; optionally only the first few."""
    df = read_table(spark, src, table).withColumn("__part", F.abs(F.xxhash64(*read_table(
        spark, src, table).columns)) % parts)
    keep = range(parts if first_parts is None else first_parts)
    for p in keep:
        (df.filter(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append")
         .parquet(os.path.join(dst, f"{table}.parquet")))


def _copy(spark, src: str, dst: str, table: str):
    read_table(spark, src, table).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(dst, f"{table}.parquet"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_ledger_stream_matches_batch_and_resumes(spark, tmp_path):
    src = dataset("sf0.001")
    root = str(tmp_path / "data")
    _split_copy(spark, src, root, "customer_transactions", 3, first_parts=2)
    jobs.bank_running_balance_stream(spark, root, max_files_per_trigger=1)
    # more files arrive; the restarted stream picks up only the new ones
    df = read_table(spark, src, "customer_transactions")
    rest = df.withColumn("__part", F.abs(F.xxhash64(*df.columns)) % 3).filter("__part = 2").drop("__part")
    rest.coalesce(1).write.mode("append").parquet(os.path.join(root, "customer_transactions.parquet"))
    got = jobs.bank_running_balance_stream(spark, root, max_files_per_trigger=1)
    ledger = banking.valid_ledger(read_table(spark, src, "customer_transactions"))
    want = ledger.groupBy("customer_id").agg(
        F.sum("signed_amount").alias("balance"), F.max("txn_date").alias("last_txn_date"),
        F.count("*").alias("txn_count"))
    assert same_rows(_rows(got), _rows(want)) is None
    # rerunning after completion changes nothing
    again = jobs.bank_running_balance_stream(spark, root)
    assert same_rows(_rows(again), _rows(want)) is None


def test_visit_summary_stream_matches_batch(spark, tmp_path):
    src = dataset("sf0.001")
    root = str(tmp_path / "data")
    _split_copy(spark, src, root, "site_events", 3)
    for t in ("page_hierarchy", "campaigns"):
        _copy(spark, src, root, t)
    got = jobs.click_visit_summary_stream(spark, root, max_files_per_trigger=1)
    want = clickstream.click_visit_summary(spark, src)
    assert same_rows(_rows(got), _rows(want)) is None


def test_small_batches_leave_older_files_alone(spark, tmp_path):
    src = dataset("sf0.001")
    root = str(tmp_path / "data")
    events = read_table(spark, src, "site_events").distinct()
    table = os.path.join(root, "site_events.parquet")
    events.filter("crc32(visit_id) % 50 > 0").repartition(4).write.parquet(table)
    jobs.click_hourly_events_stream(spark, root, max_files_per_trigger=1)
    runs = os.path.join(shared_dir(spark).removeprefix("file:"), "streams", dataset_tag(root), "hourly_events-v2", "runs")

    def files():
        return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
                for folder, _, names in os.walk(runs) for name in names if name.endswith(".parquet")}

    before = files()
    events.filter("crc32(visit_id) % 50 = 0").repartition(2).write.mode("append").parquet(table)
    got = jobs.click_hourly_events_stream(spark, root, max_files_per_trigger=1)
    after = files()
    assert before.items() <= after.items()
    added = [os.path.getsize(path) for path in after.keys() - before.keys()]
    assert 0 < sum(added) < sum(map(os.path.getsize, before)) / 4
    assert got.agg(F.sum("events")).first()[0] == events.count()


def test_hourly_stream_counts_late_and_repeated_rows_once(spark, tmp_path):
    src = dataset("sf0.001")
    root = str(tmp_path / "data")
    _split_copy(spark, src, root, "site_events", 2)
    # re-deliver the first file's rows again as a third file
    ev = spark.read.parquet(os.path.join(root, "site_events.parquet"))
    ev.limit(50).coalesce(1).write.mode("append").parquet(os.path.join(root, "site_events.parquet"))
    got = jobs.click_hourly_events_stream(spark, root, max_files_per_trigger=1)
    events = read_table(spark, src, "site_events").distinct()
    want = events.groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"),
                          "event_type").agg(F.count("*").alias("events"),
                                            F.count_distinct("visit_id").alias("visits"))
    assert same_rows(_rows(got), _rows(want)) is None


def test_ledger_stream_recovers_from_a_failed_batch(spark, tmp_path, monkeypatch):
    import pytest

    from casebook.streaming import incremental

    src = dataset("sf0.001")
    root = str(tmp_path / "data")
    _split_copy(spark, src, root, "customer_transactions", 3)
    real = incremental.process_batch
    calls = {"n": 0}

    def failing(spark_, job, base, batch, batch_id):
        written = real(spark_, job, base, batch, batch_id)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated loss after the batch wrote its files")
        return written

    monkeypatch.setattr(incremental, "process_batch", failing)
    with pytest.raises(Exception):
        jobs.bank_running_balance_stream(spark, root, max_files_per_trigger=1)
    monkeypatch.setattr(incremental, "process_batch", real)
    got = jobs.bank_running_balance_stream(spark, root, max_files_per_trigger=1)
    ledger = banking.valid_ledger(read_table(spark, src, "customer_transactions"))
    want = ledger.groupBy("customer_id").agg(
        F.sum("signed_amount").alias("balance"), F.max("txn_date").alias("last_txn_date"),
        F.count("*").alias("txn_count"))
    assert same_rows(_rows(got), _rows(want)) is None
