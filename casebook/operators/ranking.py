"""Ranking operators: extremes with ties kept, and rank-limited top-k.

Extremes are found with a partial aggregation (map-side combine) and joined
back on (group, value): a hot group's rows spread over the join by value
instead of landing in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_at_extreme(df: DataFrame, value: str, by: Sequence[str] = (),
                    largest: bool = True) -> DataFrame:
    """Rows whose ``value`` equals the max (or min) of their ``by`` group; ties kept.

    Null values never match. With no ``by`` the extreme is global and is
    attached as a scalar subquery.
    """
    agg = F.max(value) if largest else F.min(value)
    if not by:
        best = df.agg(agg).scalar()
        return df.filter(F.col(value) == best)
    best = df.groupBy(*by).agg(agg.alias("__best"))
    keyed = best.withColumnRenamed("__best", value)
    return df.join(keyed, [*by, value], "left_semi").select(*df.columns)


def rank_within(df: DataFrame, order: Sequence[Column], k: int,
                by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Rows with ``rank() <= k`` under ``order`` (gaps after ties), per ``by`` group.

    Spark pushes the rank limit below the exchange (``WindowGroupLimit``), so
    each partition ships at most k rows per group (plus ties) before ranking.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)
