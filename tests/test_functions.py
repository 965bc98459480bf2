"""Column expressions: exact rounding, text cleaning, calendars."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from casebook.functions.dates import date_d_m_yy, month_year_start, week_from_jan1, weekday_sunday0
from casebook.functions.rounding import pct_half_up, ratio_half_up, round_half_up
from casebook.functions.text import blank_to_null, id_list_pieces, pieces_are_ints


def _half_up(fr: Fraction, digits: int) -> float:
    q = Decimal(fr.numerator) / Decimal(fr.denominator)
    sign = -1 if q < 0 else 1
    return sign * float(abs(q).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_ratio_half_up_is_exact_on_boundaries(spark):
    cases = [(1005, 1000), (1, 3), (2, 3), (5, 8), (-5, 8), (7, -8), (1, 200), (0, 7),
             (123456789012345, 7), (2675, 1000), (1, 0), (None, 3)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = df.select("n", "d", ratio_half_up(F.col("n"), F.col("d"), 2).alias("r")).collect()
    for n, d, r in got:
        if n is None or d == 0:
            assert r is None
        else:
            assert r == _half_up(Fraction(n, d), 2), (n, d, r)


def test_pct_half_up_and_decimals(spark):
    df = spark.createDataFrame([(1, 8, "12.35", 3), (3, 7, "0.05", 2)], "a long, b long, m string, k int")
    rows = df.select(pct_half_up("a", "b").alias("p"),
                     ratio_half_up(F.col("m").cast("decimal(18,2)"), F.col("k"), 2, scale_in=2).alias("q"),
                     round_half_up(F.lit(2.675), 2).alias("h")).collect()
    assert [r.p for r in rows] == [12.5, 42.86]
    assert [r.q for r in rows] == [4.12, 0.03]
    assert rows[0].h == 2.68


def test_missing_modifiers_and_id_lists(spark):
    values = [None, "", "  ", "null", "NULL", " 1, 2 ", "1,,2", "3,x", "4,4"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(blank_to_null("s").alias("b"), id_list_pieces("s").alias("p")).collect()
    assert [r.b for r in rows] == [None, None, None, None, None, "1, 2", "1,,2", "3,x", "4,4"]
    assert [r.p for r in rows] == [[], [], [], [], [], ["1", "2"], ["1", "2"], ["3", "x"], ["4", "4"]]
    ok = df.select(pieces_are_ints(id_list_pieces("s")).alias("ok")).collect()
    assert [r.ok for r in ok] == [True] * 7 + [False, True]


def test_calendar_conventions(spark):
    df = spark.createDataFrame(
        [("9/4/18", "07-2018", dt.date(2020, 6, 15)), ("31/12/99", "7-2018", dt.date(2020, 1, 1)),
         ("32/1/18", "13-2018", dt.date(2020, 1, 5)), ("x", None, dt.date(2020, 12, 31))],
        "w string, m string, d date")
    rows = df.select(date_d_m_yy("w").alias("w"), month_year_start("m").alias("m"),
                     week_from_jan1("d").alias("wk"), weekday_sunday0("d").alias("wd")).collect()
    assert [r.w for r in rows] == [dt.date(2018, 4, 9), dt.date(2099, 12, 31), None, None]
    assert [r.m for r in rows] == [dt.date(2018, 7, 1), dt.date(2018, 7, 1), None, None]
    # 15 June 2020 is week 24 counted from 1 January (ISO would say 25)
    assert [r.wk for r in rows] == [24, 1, 1, 53]
    assert [r.wd for r in rows] == [1, 3, 0, 4]


def test_ratio_half_up_agrees_with_exact_fractions_on_random_pairs(spark):
    import random

    rng = random.Random(11)
    pairs = [(rng.randint(-10**12, 10**12), rng.choice([1, 3, 7, 8, 60, 99, 1000, 10**9 + 7]))
             for _ in range(500)]
    pairs += [(k * 5, 1000) for k in range(-20, 21)]  # exact half-way points
    df = spark.createDataFrame(pairs, "n long, d long")
    for digits in (0, 1, 2, 3):
        got = df.select("n", "d", ratio_half_up(F.col("n"), F.col("d"), digits).alias("r")).collect()
        for n, d, r in got:
            assert r == _half_up(Fraction(n, d), digits), (n, d, digits, r)
