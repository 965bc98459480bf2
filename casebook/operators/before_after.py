"""Before-and-after comparison of a measure around an event date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.rounding import pct_half_up


def window_flags(date_col: str, event: dt.date, weeks: int) -> tuple[Column, Column]:
    """(before, after) predicates: ``weeks`` weeks before the event (excluded) and
    the event day through the start of its ``weeks``-th week after."""
    d = F.col(date_col)
    ev = F.lit(event)
    before = (d >= F.date_sub(ev, 7 * weeks)) & (d < ev)
    after = (d >= ev) & (d <= F.date_add(ev, 7 * (weeks - 1)))
    return before, after


def before_after(df: DataFrame, date_col: str, value_col: str, event: dt.date,
                 weeks: int, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``value_col`` in the two windows around ``event`` (per ``by`` group).

    Returns ``by`` columns, before_sales, after_sales (0 when empty), change and
    change_pct (half up to 2 places, null when nothing was sold before). Only
    rows inside either window are read, and the window filter reaches the scan.
    With ``by`` only groups with rows in a window appear; without it, one row.
    """
    before, after = window_flags(date_col, event, weeks)
    inside = df.filter(before | after)
    sums = [
        F.coalesce(F.sum(F.when(before, F.col(value_col))), F.lit(0)).cast("long").alias("before_sales"),
        F.coalesce(F.sum(F.when(after, F.col(value_col))), F.lit(0)).cast("long").alias("after_sales"),
    ]
    agg = inside.groupBy(*by).agg(*sums) if by else inside.agg(*sums)
    return agg.withColumns({
        "change": F.col("after_sales") - F.col("before_sales"),
        "change_pct": pct_half_up(F.col("after_sales") - F.col("before_sales"), F.col("before_sales")),
    })
