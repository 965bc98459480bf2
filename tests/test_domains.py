"""Hand-computed cases for the analyses, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from casebook.plans import banking, clickstream, delivery, interests, retail, subscriptions, weekly
from casebook.plans.subscriptions import billing_schedule
from tests.tables import write_tables

d, ts = dt.date, dt.datetime


def test_simple_payments_anchor_on_start_day(spark, tmp_path):
    # made-up plan changes: monthly from 31 Jan, then annual; a basic plan never upgraded
    root = write_tables(spark, str(tmp_path), {"subscriptions": [
        (1, 0, d(2020, 1, 24)), (1, 1, d(2020, 1, 31)), (1, 3, d(2020, 4, 15)), (1, 3, d(2020, 4, 15)),
        (2, 0, d(2020, 11, 1)), (2, 2, d(2020, 11, 8)),
        (3, 0, d(2020, 12, 20)), (3, 1, d(2021, 1, 2)),
    ]})
    got = [(r.customer_id, r.plan_id, r.payment_date, r.amount, r.payment_order)
           for r in subscriptions.subs_payments(spark, root).orderBy("customer_id", "payment_date").collect()]
    assert got == [
        (1, 1, d(2020, 1, 31), Decimal("9.90"), 1), (1, 1, d(2020, 2, 29), Decimal("9.90"), 2),
        (1, 1, d(2020, 3, 31), Decimal("9.90"), 3), (1, 3, d(2020, 4, 15), Decimal("199.00"), 4),
        (2, 2, d(2020, 11, 8), Decimal("19.90"), 1), (2, 2, d(2020, 12, 8), Decimal("19.90"), 2),
    ]


def test_full_billing_rules():
    changes = [(1, 0, d(2020, 1, 1)), (1, 1, d(2020, 1, 8)), (1, 2, d(2020, 3, 20)), (1, 3, d(2020, 6, 1))]
    got = billing_schedule(changes, d(2020, 12, 31))
    assert got == [
        (1, 1, d(2020, 1, 8), Decimal("9.90")), (1, 1, d(2020, 2, 8), Decimal("9.90")),
        (1, 1, d(2020, 3, 8), Decimal("9.90")),
        # upgrade at once, reduced by the basic payment covering 20 March
        (1, 2, d(2020, 3, 20), Decimal("10.00")), (1, 2, d(2020, 4, 20), Decimal("19.90")),
        (1, 2, d(2020, 5, 20), Decimal("19.90")),
        # annual starts at the first monthly anniversary on or after 1 June
        (1, 3, d(2020, 6, 20), Decimal("199.00")),
    ]
    churned = [(2, 0, d(2020, 1, 1)), (2, 2, d(2020, 1, 8)), (2, 4, d(2020, 3, 1))]
    got = billing_schedule(churned, d(2020, 12, 31))
    assert got == [(2, 2, d(2020, 1, 8), Decimal("19.90")), (2, 2, d(2020, 2, 8), Decimal("19.90"))]


def test_a_change_replaces_one_that_has_not_taken_effect():
    # made-up changes of mind within a paid month
    back = billing_schedule([(1, 2, d(2020, 1, 1)), (1, 1, d(2020, 1, 10)), (1, 2, d(2020, 1, 20))], d(2020, 2, 15))
    assert back == [(1, 2, d(2020, 1, 1), Decimal("19.90")), (1, 2, d(2020, 2, 1), Decimal("19.90"))]
    annual = billing_schedule([(1, 2, d(2020, 1, 1)), (1, 1, d(2020, 1, 10)), (1, 3, d(2020, 1, 20))], d(2020, 12, 31))
    assert annual == [(1, 2, d(2020, 1, 1), Decimal("19.90")), (1, 3, d(2020, 2, 1), Decimal("199.00"))]


def test_upgrade_credit_lasts_until_the_paid_month_ends():
    # made-up basic plan from a month's last day: the payment of 29 February runs to 31 March
    got = billing_schedule([(1, 1, d(2020, 1, 31)), (1, 2, d(2020, 3, 30))], d(2020, 3, 31))
    assert got == [(1, 1, d(2020, 1, 31), Decimal("9.90")), (1, 1, d(2020, 2, 29), Decimal("9.90")),
                   (1, 2, d(2020, 3, 30), Decimal("10.00"))]


def test_runs_cleaning_and_conflicts(spark, tmp_path):
    # made-up runner assignments with hand-typed units
    root = write_tables(spark, str(tmp_path), {"runner_orders": [
        (1, 1, "2021-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "2021-01-01 19:10:54", "13.4 km", "20 mins ", "null"),
        (3, 2, "null", "null", "null", "Restaurant Cancellation"),
        (4, 2, "2021-01-02 10:00:00", "10", "25 minute(s)", None),
        (4, 2, "2021-01-02 10:00:00", "10", "25 minute(s)", None),
        (5, 3, "2021-01-03 10:00:00", "7", "15", None),
        (5, 3, "2021-01-03 10:00:05", "7", "15", None),
        (6, 3, "soon", "5", "10", None),
    ]})
    got = {r.order_id: (r.distance_km, r.duration_min, r.delivered)
           for r in delivery.delivery_clean_runs(spark, root).collect()}
    assert got == {1: (Decimal("20.00"), 32, True), 2: (Decimal("13.40"), 20, True),
                   3: (None, None, False), 4: (Decimal("10.00"), 25, True)}
    ratings = {r.order_id: (r.speed_kmh, r.rating) for r in delivery.delivery_ratings(spark, root).collect()}
    # 20 km in 32 min: hours 0.53 -> 37.74 km/h; 13.4 km in 20 min: hours 0.33 -> 40.61
    # 10 km in 25 min: hours 0.42 -> 23.81
    assert ratings == {1: (37.74, 4), 2: (40.61, 4), 4: (23.81, 3)}


def test_lines_numbering_and_ingredient_bag(spark, tmp_path):
    t = ts(2021, 1, 1, 18, 5, 2)
    root = write_tables(spark, str(tmp_path), {"pizza_orders": [
        (10, 7, 1, "", "", t), (10, 7, 1, "null", None, t), (10, 7, 1, None, "null", t),
        (10, 7, 2, "4", "1, 5", t), (11, 8, 1, "2, 6", "1,4 ,4", t), (12, 9, 1, "x", "", t),
    ]})
    lines = {(r.order_id, r.line_no): (r.pizza_id, r.exclusion_ids, r.extra_ids)
             for r in delivery.clean_lines(spark, root).collect()}
    assert sorted(lines) == [(10, 1), (10, 2), (10, 3), (10, 4), (11, 1)]
    assert lines[(11, 1)] == (1, [2, 6], [1, 4, 4])
    bag = {(r.order_id, r.topping_id): r.quantity
           for r in delivery.recipe_item_ingredients(spark, root).filter("order_id = 11").collect()}
    # recipe 1,2,3,4,5,6,8,10 minus 2 and 6, plus 1 and 4 twice
    assert bag == {(11, 1): 2, (11, 3): 1, (11, 4): 3, (11, 5): 1, (11, 8): 1, (11, 10): 1}
    labels = {r.order_id: r.label for r in delivery.recipe_item_label(spark, root).collect()
              if r.line_no == 1}
    assert labels[11] == "Pizza 1 - Exclude 2, 6 - Extra 1, 4"


def test_recurring_revenue_and_cohorts_follow_the_plans_at_month_ends(spark, tmp_path):
    # made-up customers: 1 upgrades within January, leaves in April and returns in June; 2 never pays
    root = write_tables(spark, str(tmp_path), {"subscriptions": [
        (1, 0, d(2020, 1, 1)), (1, 1, d(2020, 1, 8)), (1, 2, d(2020, 1, 31)), (1, 2, d(2020, 1, 31)),
        (1, 4, d(2020, 4, 30)), (1, 3, d(2020, 6, 1)), (2, 0, d(2020, 3, 5)), (2, 9, d(2020, 9, 1))]})
    got = [tuple(map(float, r[1:])) for r in
           sorted(subscriptions.subs_recurring_revenue(spark, root).collect(), key=lambda r: r["month_start"])]
    assert got == [(0, 238.8, 0, 0, 0, 238.8, 1), (238.8, 0, 0, 0, 0, 238.8, 1), (238.8, 0, 0, 0, 0, 238.8, 1),
                   (238.8, 0, 0, 0, 238.8, 0, 0), (0, 0, 0, 0, 0, 0, 0), (0, 199, 0, 0, 0, 199, 1)]
    cohorts = sorted(tuple(r) for r in subscriptions.subs_retention_cohorts(spark, root).collect())
    january = [(d(2020, 1, 1), i, 1, paying, 100.0 * paying) for i, paying in enumerate([1, 1, 1, 0, 0, 1])]
    assert cohorts == january + [(d(2020, 3, 1), i, 1, 0, 0.0) for i in range(4)]


def test_daily_interest_matches_day_by_day_replay(spark, tmp_path):
    rows = [(1, d(2020, 1, 1), "deposit", 1000), (1, d(2020, 1, 20), "purchase", 1500),
            (1, d(2020, 2, 10), " Deposit ", 2000), (2, d(2020, 2, 1), "deposit", 300),
            (2, d(2020, 2, 1), "withdrawal", 100), (3, d(2020, 3, 31), "deposit", None)]
    root = write_tables(spark, str(tmp_path), {"customer_transactions": rows})
    got = {r.month_start: (r.simple_interest, r.compound_interest)
           for r in banking.bank_daily_interest(spark, root).collect()}
    r = 0.06 / 365
    simple: dict = {}
    comp: dict = {}
    last = d(2020, 2, 10)  # the last valid ledger date
    for cust, first in ((1, d(2020, 1, 1)), (2, d(2020, 2, 1))):
        flows: dict = {}
        for c, day, kind, amt in rows:
            if c == cust and amt is not None:
                flows[day] = flows.get(day, 0) + (amt if kind.strip().lower() == "deposit" else -amt)
        bal, cbal, day = 0, 0.0, first
        while day <= last:
            m = day.replace(day=1)
            bal += flows.get(day, 0)
            simple[m] = simple.get(m, 0.0) + max(0, bal) * r
            base = cbal + flows.get(day, 0)
            i = max(0.0, base) * r
            comp[m] = comp.get(m, 0.0) + i
            cbal = base + i
            day += dt.timedelta(days=1)
    assert set(got) == set(simple)
    for m in got:
        assert abs(got[m][0] - simple[m]) < 1e-9 and abs(got[m][1] - comp[m]) < 1e-9


def test_weekly_cleaning_edge_rows(spark, tmp_path):
    row = ("15/6/20", "ASIA", "Retail", None, "New", 10, 1005)
    root = write_tables(spark, str(tmp_path), {"weekly_sales": [
        row, row, ("8/6/20", "ASIA", "Shopify", "null", "Guest", 0, 7), ("8/6/20", "ASIA", "Retail", "F3", "New", 3, 10),
        ("99/9/20", "ASIA", "Retail", "C1", "New", 1, 1),
    ]})
    got = sorted((r.week_date, r.segment, r.age_band, r.demographic, r.avg_transaction)
                 for r in weekly.weeks(spark, root).collect())
    assert got == [(d(2020, 6, 8), "F3", "Retirees", "Families", 3.33),
                   (d(2020, 6, 8), "unknown", "unknown", "unknown", None),
                   (d(2020, 6, 15), "unknown", "unknown", "unknown", 100.5)]
    impact = weekly.weekly_impact_4w(spark, root).collect()[0]
    assert (impact.before_sales, impact.after_sales, impact.change, impact.change_pct) == (17, 1005, 988, 5811.76)


def test_monthly_report_matches_the_reports_on_the_month(spark):
    from pyspark.sql import functions as F

    from casebook.sources.tables import read_table
    from tests.conftest import dataset

    root = dataset("sf0.001")
    got = {(r.report, r.key, r.metric): r.value
           for r in retail.retail_monthly_report(spark, root, d(2021, 2, 1)).collect()}
    lines = read_table(spark, root, "basket_lines").filter(
        (F.col("start_txn_time") >= F.lit(ts(2021, 2, 1))) & (F.col("start_txn_time") < F.lit(ts(2021, 3, 1))))
    high = retail.high_level(lines).collect()[0]
    assert got[("retail_high_level", "all", "gross_revenue")] == high.gross_revenue
    assert got[("retail_high_level", "all", "total_discount")] == float(high.total_discount)
    stats = retail.transaction_stats(lines).collect()[0]
    assert got[("retail_transaction_stats", "all", "avg_revenue")] == stats.avg_revenue
    pen = {r.product_name: r.penetration_pct for r in retail.penetration(
        lines, read_table(spark, root, "product_details")).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "retail_penetration"} == pen
    assert retail.retail_monthly_report(spark, root, d(2030, 1, 1)).count() == 0


def test_recipes_are_read_from_the_menus_text(spark, tmp_path):
    t = ts(2021, 1, 1, 12)
    root = write_tables(spark, str(tmp_path), {
        "pizza_menu": [("topping", 1, "Olives", None), ("topping", 2, "Cheese", None),
                       ("pizza", 1, "Plain", " 2, 1,,2 , 99,x"), ("pizza", 2, "Empty", None)],
        "pizza_orders": [(1, 1, 1, None, None, t), (2, 1, 1, "", "", t)]})
    got = sorted(tuple(r) for r in delivery.recipe_normalize(spark, root).collect())
    assert got == [(1, "Plain", 1, "Olives"), (1, "Plain", 2, "Cheese"), (1, "Plain", 99, None)]
    assert [tuple(r) for r in delivery.recipe_ingredients(spark, root).collect()] == [(1, "Plain", ["Cheese", "Olives"])]


def test_long_ids_that_fit_their_type_are_kept(spark, tmp_path):
    t = ts(2021, 1, 1, 12)
    root = write_tables(spark, str(tmp_path), {
        "pizza_orders": [(1, 1, 1, "1234567890", None, t), (2, 1, 1, "12345678901", None, t)],
        "interest_metrics": [("7", "2018", "07-2018", "1234567890123456789", 1.0, 1.0, 1, 1.0),
                             ("7", "2018", "07-2018", "12345678901234567890", 1.0, 1.0, 1, 1.0)]})
    assert [r["exclusion_ids"] for r in delivery.clean_lines(spark, root).collect()] == [[1234567890]]
    assert [r["interest_id"] for r in interests.panel(spark, root).collect()] == [1234567890123456789]


def test_two_stints_that_start_on_one_day_both_count(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), {"customer_nodes": [
        (1, 1, 1, d(2020, 1, 1), d(2020, 1, 1)), (1, 1, 2, d(2020, 1, 1), d(2020, 1, 11)),
        (1, 1, 2, d(2020, 1, 12), d(2020, 1, 21))]})
    assert tuple(banking.bank_stint_days_merged(spark, root).first()) == (2, 10.0)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_runs_are_typed_alike_in_every_session_zone(spark, tmp_path, zone):
    root = write_tables(spark, str(tmp_path), {"runner_orders": [
        (1, 1, "2021-03-14 02:10:00", "5km", "10 mins", None), (2, 1, "2021-03-14 12:00:00", "5", "99999999999", None),
        (3, 1, "2021-03-14 12:00:00", "9" * 30, "5", None), (4, 1, "soon", "5", "5", None)]})
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = delivery.clean_runs(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r["order_id"], r["pickup_time"], r["duration_min"]) for r in rows] == [(1, ts(2021, 3, 14, 2, 10), 10)]


def test_a_month_without_lines_replaces_its_report(spark, tmp_path):
    product = ("aaaaaa", "Jeans", 1, 1, 1, "Women", "Jeans", "Navy", 10)
    line = ("aaaaaa", 1, 10, 0, True, "t1", ts(2021, 1, 5))
    root = write_tables(spark, str(tmp_path), {"product_details": [product], "basket_lines": [line]})
    assert retail.retail_monthly_report(spark, root, d(2021, 1, 1)).count() > 0
    write_tables(spark, root, {"basket_lines": []})
    assert retail.retail_monthly_report(spark, root, d(2021, 1, 1)).count() == 0


def test_users_and_their_cookies(spark, tmp_path):
    events = [("v", c, 1, 1, i, ts(2020, 1, 1)) for i, c in enumerate(["a", "a", "b", "c", "crawler"])]
    owned = [(1, "a"), (1, "b"), (1, "b"), (2, "c"), (2, "idle"), (3, "never")]
    root = write_tables(spark, str(tmp_path), {
        "site_events": events, "users": [(u, c, ts(2020, 1, 1)) for u, c in owned]})
    assert clickstream.click_users(spark, root).first()[0] == 3
    assert tuple(clickstream.click_cookies_per_user(spark, root).first()) == (2, 1.5)


def test_interests_against_the_dictionary(spark, tmp_path):
    def metric(month, interest):
        return (month[1:2], "2018", f"{month}-2018", interest, 1.0, 1.0, 1, 1.0)

    root = write_tables(spark, str(tmp_path), {
        "interest_metrics": [metric("07", "1"), metric("08", "1"), metric("08", "1"), metric("07", "2")],
        "interest_map": [(1, "Tea", None, ts(2018, 8, 1), None), (3, "Silent", None, None, None)]})
    rows = {r["interest_id"]: tuple(r)[1:] for r in interests.interest_map_reconcile(spark, root).collect()}
    assert rows == {1: ("Tea", True, True, 2, 1), 2: (None, True, False, 1, 0), 3: ("Silent", False, True, 0, 0)}
