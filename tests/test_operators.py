"""Reusable operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casebook.operators import intervals
from casebook.operators.baskets import combination_counts, top_combination
from casebook.operators.ledger import monthly_closing, running_balance
from casebook.operators.quantiles import exact_quantiles
from casebook.operators.ranking import rank_within, rows_at_extreme


def test_rows_at_extreme_keeps_ties_and_ignores_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("b", None), ("b", 2), ("c", None)],
                               "k string, v int")
    got = sorted(tuple(r) for r in rows_at_extreme(df, "v", by=["k"]).collect())
    assert got == [("a", 3), ("a", 3), ("b", 2)]
    low = sorted(tuple(r) for r in rows_at_extreme(df, "v", largest=False).collect())
    assert low == [("a", 1)]


def test_rank_within_has_gaps_after_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 5, 4, 3, 3, 1])], "i int, v int")
    got = sorted((r.i, r.rank) for r in rank_within(df, [F.col("v").desc()], 3).collect())
    assert got == [(0, 1), (1, 1), (2, 3)]


def test_basket_triples_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for basket in range(300):
        size = rng.randint(0, 7)
        for _ in range(size):
            rows.append((basket, f"item{rng.randint(0, 9)}"))  # repeats inside a basket
    rows.append((999, None))
    df = spark.createDataFrame(rows, "basket int, item string")
    want = Counter()
    by_basket: dict[int, set] = {}
    for b, i in rows:
        if i is not None:
            by_basket.setdefault(b, set()).add(i)
    for items in by_basket.values():
        for combo in itertools.combinations(sorted(items), 3):
            want[combo] += 1
    got = {(r.item_1, r.item_2, r.item_3): r.frequency
           for r in combination_counts(df, "basket", "item", 3).collect()}
    assert got == dict(want)
    best = max(want.values())
    top = {(r.item_1, r.item_2, r.item_3) for r in top_combination(df, "basket", "item", 3).collect()}
    assert top == {c for c, n in want.items() if n == best}


def test_rows_find_all_intervals_around_them(spark, monkeypatch):
    rng = random.Random(3)
    day = dt.datetime(2019, 11, 20)

    def moment():
        # quarter days over 200 days, so many rows fall on a start or an end
        return day + dt.timedelta(hours=6 * rng.randint(0, 800))

    rows = [(i, moment()) for i in range(300)] + [(300, None)]
    spans = [(i, moment(), moment()) for i in range(25)]  # about half of them end before they start
    spans += [(25, day, day + dt.timedelta(days=200)), (26, rows[0][1], rows[0][1]), (27, None, day), (28, day, None)]
    facts = spark.createDataFrame(rows, "id int, t timestamp_ntz")
    table = spark.createDataFrame(spans, "span int, s timestamp_ntz, e timestamp_ntz")
    whole = [(span, s, e) for span, s, e in spans if s and e]
    closed = {(i, span) for i, t in rows for span, s, e in whole if t and s <= t <= e}
    inner = {(i, span) for i, t in rows for span, s, e in whole if t and s < t < e}
    first = {i: max((span for j, span in closed if i == j), default=None) for i, _ in rows}
    for limit in (intervals.CUTS_MAX_BYTES, -1):
        monkeypatch.setattr(intervals, "CUTS_MAX_BYTES", limit)
        for strict, want in ((False, closed), (True, inner)):
            got = intervals.attach_intervals(facts, "t", table, "s", "e", strict=strict).collect()
            assert {(r.id, r.span) for r in got} == want and len(got) == len(want)
        got = intervals.attach_first_interval(facts, "t", table, "s", "e", [F.col("span").desc()]).collect()
        assert {r.id: r.span for r in got} == first and len(got) == len(rows)


def test_exact_quantiles_match_the_sorted_values(spark):
    rng = random.Random(11)
    shares = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    for values in ([rng.choice([7, rng.randint(-50, 500)]) for _ in range(401)], [3], [5, 1], [None, None], []):
        rows = spark.createDataFrame([(v,) for v in values + [None]], "v long")
        known = sorted(v for v in values if v is not None)
        want = []
        for p in shares:
            h = p * (len(known) - 1)
            low, high = int(h), -int(-h // 1)
            want.append(known[low] + (h - low) * (known[high] - known[low]) if known else None)
        for ranges in (1, 20, 1000):
            got = exact_quantiles(rows, "v", shares, ranges).collect()
            assert [tuple(r) for r in got] == [pytest.approx(tuple(want))], (values[:5], ranges)


def test_running_balance_shares_end_of_day_value(spark):
    d = dt.date
    ledger = spark.createDataFrame(
        [(1, d(2020, 1, 2), 312), (1, d(2020, 1, 5), -300), (1, d(2020, 1, 5), 12), (1, d(2020, 3, 1), -652),
         (2, d(2020, 2, 1), 5)], "c long, day date, amt long")
    got = sorted((r.c, r.day, r.running_balance) for r in
                 running_balance(ledger, "c", "day", "amt").collect())
    assert got == [(1, d(2020, 1, 2), 312), (1, d(2020, 1, 5), 24), (1, d(2020, 1, 5), 24),
                   (1, d(2020, 3, 1), -628), (2, d(2020, 2, 1), 5)]
    closing = sorted((r.c, r.month_start, r.net_flow, r.closing_balance)
                     for r in monthly_closing(ledger, "c", "day", "amt").collect())
    assert closing == [
        (1, d(2020, 1, 1), 24, 24), (1, d(2020, 2, 1), 0, 24), (1, d(2020, 3, 1), -652, -628),
        (2, d(2020, 2, 1), 5, 5), (2, d(2020, 3, 1), 0, 5)]
