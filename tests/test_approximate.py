"""Approximate jobs stay inside their stated error bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casebook.plans import banking, clickstream, retail
from casebook.sources.tables import read_table
from tests.conftest import dataset


def _rank_ok(values: list, q: float, got) -> bool:
    xs = sorted(values)
    n = len(xs)
    return any(x == got and abs(i - q * (n - 1)) <= 0.01 * n + 1 for i, x in enumerate(xs))


def test_revenue_quartiles_approx_are_observed_near_exact_rank(spark):
    root = dataset("sf0.01")
    got = retail.retail_revenue_quartiles_approx(spark, root).collect()[0]
    lines = read_table(spark, root, "basket_lines")
    revenues = [r.v for r in lines.groupBy("txn_id").agg(
        F.sum(F.col("qty") * F.col("price")).alias("v")).collect()]
    for q, v in ((0.25, got.p25), (0.5, got.p50), (0.75, got.p75)):
        assert _rank_ok(revenues, q, v)


def test_stint_percentiles_approx_are_observed_near_exact_rank(spark):
    root = dataset("sf0.01")
    got = {r.region_id: r for r in banking.bank_stint_percentiles_approx(spark, root).collect()}
    nodes = read_table(spark, root, "customer_nodes").filter("end_date <> DATE'9999-12-31'")
    days: dict = {}
    for r in nodes.select("region_id", F.datediff("end_date", "start_date").alias("d")).collect():
        days.setdefault(r.region_id, []).append(r.d)
    assert set(got) == set(days)
    for region, values in days.items():
        row = got[region]
        for q, v in ((0.5, row.p50_days), (0.8, row.p80_days), (0.95, row.p95_days)):
            assert _rank_ok(values, q, v)


def test_daily_cookie_estimates_within_five_percent(spark):
    root = dataset("sf0.01")
    got = {r.event_day: r.estimated_cookies
           for r in clickstream.click_daily_cookies_approx(spark, root).collect()}
    exact = {r.d: r.n for r in read_table(spark, root, "site_events").groupBy(
        F.to_date("event_time").alias("d")).agg(F.count_distinct("cookie_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_active_users_are_counted_for_any_period_within_five_percent(spark, name):
    root = dataset(name)
    got = {r.day: r[1:] for r in clickstream.click_active_users(spark, root).collect()}
    owned = read_table(spark, root, "site_events").join(read_table(spark, root, "users").drop("start_date"), "cookie_id")
    on_day: dict = {}
    for r in owned.select(F.to_date("event_time").alias("day"), "user_id").distinct().collect():
        on_day.setdefault(r.day, set()).add(r.user_id)
    first, last = min(on_day), max(on_day)
    assert sorted(got) == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for day, estimates in got.items():
        for days, estimate in zip((1, 7, 30), estimates):
            n = len(set().union(*(on_day.get(day - dt.timedelta(days=i), ()) for i in range(days))))
            assert abs(estimate - n) <= 0.05 * n
