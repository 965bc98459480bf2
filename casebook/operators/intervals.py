"""Attributing timestamped rows to the periods (campaigns, contracts) that hold them.

Spark has no interval join. Here the periods are cut into pieces at every start
and end, so that each moment lies in one piece and a piece's periods hold all of
it. A row finds its piece by binary search in the sorted cuts and joins the
periods of the piece on equality, however long and overlapping they are.

The search takes all cuts along with each row, so only tables of a checked size are
cut. The periods of larger ones are laid out as the whole months they hold and the
days before and after these, which the rows join by their day and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.dimensions import fits_broadcast

# Largest estimated size of a table of periods that is cut into pieces.
CUTS_MAX_BYTES = 64 * 1024
# Steps of the binary search, enough for two million cuts.
SEARCH_STEPS = [1 << i for i in reversed(range(21))]
MOMENT = "INTERVAL '0.000001' SECOND"


def last_at_most(ascending: Column, value: Column) -> Column:
    """The last element of an ascending array that is no larger than ``value``; null if there is none."""
    at = F.aggregate(F.array(*map(F.lit, SEARCH_STEPS)), F.lit(0), lambda found, step: F.when(
        F.get(ascending, found + step - 1) <= value, found + step).otherwise(found))
    return F.get(ascending, at - 1)


def _in_pieces(facts: DataFrame, ts: Column, periods: DataFrame, start: Column,
               end: Column) -> tuple[DataFrame, DataFrame]:
    """``facts`` with their ``__piece``, and a row for every piece and period from ``start`` until before ``end``."""
    periods = periods.filter(start < end)
    bounds = periods.select(F.explode(F.array(start, end)).alias("cut"))
    cuts = bounds.agg(F.sort_array(F.collect_set("cut"))).scalar()
    first, after = F.array_position("__cuts", start), F.array_position("__cuts", end)
    pieces = (periods.withColumn("__cuts", cuts)
              .withColumn("__piece", F.explode(F.slice("__cuts", first, after - first))).drop("__cuts"))
    placed = facts.withColumn("__cuts", cuts).withColumn("__piece", last_at_most(F.col("__cuts"), ts)).drop("__cuts")
    return placed, pieces


def _calendar_blocks(first: Column, last: Column) -> Column:
    """The whole months from one date to another, and the days before and after them."""
    def span(a: Column, b: Column, unit: str) -> Column:
        dates = F.when(a <= b, F.sequence(a, b, F.expr(f"INTERVAL 1 {unit}"))).otherwise(F.array())
        return F.transform(dates, lambda day: F.struct(F.lit(unit).alias("unit"), day.alias("day")))

    month = F.add_months(F.trunc(F.date_sub(first, 1), "month"), 1)
    rest = F.trunc(F.date_add(last, 1), "month")
    parts = F.concat(span(first, F.date_sub(month, 1), "DAY"), span(month, F.add_months(rest, -1), "MONTH"),
                     span(rest, last, "DAY"))
    return F.when(month < rest, parts).otherwise(span(first, last, "DAY"))


def attach_intervals(facts: DataFrame, ts_col: str, intervals: DataFrame,
                     start_col: str, end_col: str, strict: bool = False) -> DataFrame:
    """Inner-join ``facts`` to every interval containing ``facts[ts_col]``.

    ``strict`` excludes both ends (start < ts < end); otherwise both ends are
    included. A fact inside several intervals appears once per interval.
    Interval columns keep their names; fact and interval columns must not clash.
    """
    ts, start, end = F.col(ts_col), F.col(start_col), F.col(end_col)
    if fits_broadcast(intervals, CUTS_MAX_BYTES):
        moment = F.expr(MOMENT)
        bounds = (start + moment, end) if strict else (start, end + moment)
        placed, pieces = _in_pieces(facts, ts, intervals, *bounds)
        return placed.join(pieces, "__piece").drop("__piece")
    inside = (start < ts) & (ts < end) if strict else (start <= ts) & (ts <= end)
    blocks = intervals.withColumn("__block", F.explode(_calendar_blocks(F.to_date(start), F.to_date(end))))
    own = F.array(F.struct(F.lit("DAY").alias("unit"), F.to_date(ts).alias("day")),
                  F.struct(F.lit("MONTH").alias("unit"), F.trunc(F.to_date(ts), "month").alias("day")))
    return facts.withColumn("__block", F.explode(own)).join(blocks, "__block").filter(inside).drop("__block")


def attach_first_interval(facts: DataFrame, ts_col: str, intervals: DataFrame, start_col: str, end_col: str,
                          order: Sequence[Column]) -> DataFrame:
    """Left-join ``facts`` to the first interval by ``order`` among those containing ``facts[ts_col]``, ends included.

    The choice is made once for each piece of time, so ``facts`` are read once and not regrouped.
    """
    if fits_broadcast(intervals, CUTS_MAX_BYTES):
        facts, held = _in_pieces(facts, F.col(ts_col), intervals, F.col(start_col), F.col(end_col) + F.expr(MOMENT))
        key = "__piece"
    else:
        held, key = attach_intervals(facts.select(ts_col).distinct(), ts_col, intervals, start_col, end_col), ts_col
    best = held.withColumn("__order", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return facts.join(best.filter("__order = 1").drop("__order"), key, "left").drop("__piece")
