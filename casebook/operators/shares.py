"""Share-of-total operators on aggregated measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.rounding import pct_half_up


def with_group_total(df: DataFrame, value: str, within: Sequence[str] = (),
                     total_col: str = "__total") -> DataFrame:
    """Attach the sum of ``value`` over each ``within`` group (global when empty).

    The totals are a small aggregate joined back on the group keys (or a
    scalar subquery for the global total), never an unpartitioned window.
    """
    if not within:
        return df.withColumn(total_col, df.agg(F.sum(value)).scalar())
    totals = df.groupBy(*within).agg(F.sum(value).alias(total_col))
    return df.join(totals, list(within), "left")


def share_of_total(df: DataFrame, value: str, within: Sequence[str] = (),
                   pct_col: str = "pct", digits: int = 2) -> DataFrame:
    """Attach ``pct_col`` = 100 * value / its group total, rounded half up."""
    out = with_group_total(df, value, within)
    return out.withColumn(pct_col, pct_half_up(F.col(value), F.col("__total"), digits)).drop("__total")
