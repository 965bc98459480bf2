"""Hand-computed cases for attribution, node loads, plan survival, buying rules and key links, on made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from casebook.plans import banking, clickstream, integrity, retail, subscriptions
from casebook.sources.tables import SCHEMAS
from tests.tables import write_tables

d, ts = dt.date, dt.datetime
FOREVER = d(9999, 12, 31)


def test_purchases_go_to_the_latest_click_within_the_window(spark, tmp_path):
    click, buy = 5, 3
    events = [
        ("v1", "a", 1, click, 1, ts(2020, 1, 1, 12)), ("v1", "a", 1, buy, 2, ts(2020, 1, 1, 12)),
        # exactly 30 days later, from the user's other browser, and one second too late
        ("v2", "b", 1, buy, 1, ts(2020, 1, 31, 12)), ("v3", "b", 1, buy, 1, ts(2020, 1, 31, 12, 0, 1)),
        # a later click outside all campaigns takes over
        ("v4", "a", 1, click, 1, ts(2020, 3, 5)), ("v5", "a", 1, buy, 1, ts(2020, 3, 6)),
        # another user's purchase, and a cookie without a user
        ("v6", "c", 1, buy, 1, ts(2020, 1, 2)), ("v7", "x", 1, click, 1, ts(2020, 1, 2)),
    ]
    root = write_tables(spark, str(tmp_path), {
        "site_events": events + events[:2],
        "users": [(1, "a", ts(2020, 1, 1)), (1, "b", ts(2020, 1, 1)), (2, "c", ts(2020, 1, 1))] * 2,
        "campaigns": [(2, "1-2", "Early", ts(2020, 1, 1), ts(2020, 2, 1)), (1, "1-2", "Same start", ts(2020, 1, 1), ts(2020, 1, 9))]})
    got = {tuple(r) for r in clickstream.click_ad_attribution(spark, root).collect()}
    assert got == {(1, "Same start", 1, 1, 2, 1, 1), (None, None, 1, 1, 1, 1, 1)}


@pytest.mark.parametrize("days", [1, 2, 7])
def test_a_shorter_window_credits_fewer_purchases(spark, tmp_path, days):
    events = [("v", "a", 1, 5, 0, ts(2020, 1, 1, 23))] + [("w", "a", 1, 3, n, ts(2020, 1, 1, 23) + dt.timedelta(n)) for n in range(9)]
    root = write_tables(spark, str(tmp_path), {
        "site_events": events, "users": [(1, "a", ts(2020, 1, 1))], "campaigns": []})
    assert clickstream.click_ad_attribution(spark, root, days).first().purchases == days + 1


def test_node_loads_follow_balances_and_stints(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), {
        "customer_transactions": [
            (1, d(2020, 1, 10), "deposit", 100), (1, d(2020, 1, 20), "purchase", 150), (1, d(2020, 2, 5), "deposit", 80),
            (2, d(2020, 1, 15), "deposit", 40), (2, d(2020, 3, 2), "deposit", 1), (2, d(2020, 3, 2), "gift", 500)],
        "customer_nodes": [
            # overlapping stints on one node count once
            (1, 1, 1, d(2020, 1, 1), d(2020, 1, 31)), (1, 1, 1, d(2020, 1, 12), FOREVER),
            (2, 1, 1, d(2020, 1, 1), d(2020, 1, 16)), (2, 1, 2, d(2020, 1, 17), FOREVER),
            (3, 2, 1, d(2020, 1, 1), FOREVER)]})
    got = {tuple(r) for r in banking.bank_node_capacity(spark, root).collect()}
    jan, feb, mar = d(2020, 1, 1), d(2020, 2, 1), d(2020, 3, 1)
    assert got == {
        (1, 1, jan, 140, d(2020, 1, 15), 0), (1, 1, feb, 30, d(2020, 2, 5), 30), (1, 1, mar, 30, mar, 30),
        (1, 2, jan, 40, d(2020, 1, 17), 40), (1, 2, feb, 40, feb, 40), (1, 2, mar, 41, d(2020, 3, 2), 41),
        (2, 1, jan, 0, d(2020, 1, 10), 0), (2, 1, feb, 0, feb, 0), (2, 1, mar, 0, mar, 0)}


def test_unfinished_stays_count_as_at_risk_only(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), {"subscriptions": [
        (1, 1, d(2020, 1, 1)), (1, 4, d(2020, 1, 11)),
        # a repeated plan is one stay of 20 days
        (2, 1, d(2020, 1, 1)), (2, 1, d(2020, 1, 5)), (2, 2, d(2020, 1, 21)),
        # left on the basic plan for 15 days when the data end, and an unknown plan
        (3, 1, d(2020, 1, 16)), (4, 4, d(2020, 1, 31)), (3, 9, d(2020, 1, 20))]})
    got = sorted(tuple(r) for r in subscriptions.subs_plan_survival(spark, root).collect())
    assert [r[:4] for r in got] == [(1, 10, 3, 1), (1, 20, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([200 / 3, 0])


def test_rules_include_sets_with_exactly_the_least_share(spark, tmp_path):
    lines = [("a", "t0"), ("a", "t0"), ("b", "t0"), ("z", "t0")] + [("a", f"t{n}") for n in range(1, 50)]
    lines += [("c", f"t{n}") for n in range(50, 100)]
    at = ts(2021, 1, 1)
    root = write_tables(spark, str(tmp_path), {
        "basket_lines": [(item, 1, 10, 0, True, txn, at) for item, txn in lines],
        "product_details": [(item, item, 1, 1, 1, "c", "s", "s", 10) for item in "abc"]})
    got = {(r.if_bought, r.then_bought, r.baskets): (r.confidence, r.lift)
           for r in retail.retail_buying_rules(spark, root).collect()}
    assert got == {("a", "b", 1): pytest.approx((1 / 50, 2)), ("b", "a", 1): pytest.approx((1, 2))}
    assert retail.retail_buying_rules(spark, root, 1.5).count() == 0


def test_key_links_tell_null_orphan_and_unused_keys(spark, tmp_path):
    tables = {name: [] for name in SCHEMAS}
    panel = ("1", "2020", "01-2020")
    tables["interest_metrics"] = [(*panel, key, 1.0, 1.0, 1, 1.0) for key in (" 07", "7", "8", "x", "x", None)]
    tables["interest_map"] = [(7, "Seven", None, None, None), (9, "Nine", None, None, None)]
    tables["pizza_menu"] = [("pizza", 1, "Made-up", None), ("topping", 2, "Made-up", None)]
    root = write_tables(spark, str(tmp_path), tables)
    got = {r.link: tuple(r)[1:] for r in integrity.audit_key_links(spark, root).collect()}
    assert len(got) == 8
    assert got.pop("interest_metrics.interest_id") == (6, 1, 3, 2, 1)
    assert got.pop("pizza_orders.pizza_id") == (0, 0, 0, 0, 1)
    assert set(got.values()) == {(0, 0, 0, 0, 0)}


def test_empty_tables_give_no_rows(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), {name: [] for name in SCHEMAS})
    for report in (clickstream.click_ad_attribution, banking.bank_node_capacity, subscriptions.subs_plan_survival,
                   retail.retail_buying_rules):
        assert report(spark, root).count() == 0
