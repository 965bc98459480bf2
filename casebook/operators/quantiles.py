"""Exact quantiles of a column too large to sort in one place.

Values are counted, and the distinct ones dealt into ranges of about the same
number of values. The ranges' counts tell in which of them the wanted ranks lie,
so that only a few ranges are sorted, each by a task of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.intervals import last_at_most

RANGES = 1000


def exact_quantiles(df: DataFrame, value: str, shares: Sequence[float], ranges: int = RANGES) -> DataFrame:
    """One row with a column ``q0``, ``q1``, ... for each of ``shares``: continuous quantiles of ``value``.

    With the n values in order from 0, share p is at h = p * (n - 1), between its two
    neighbours where h isn't whole. Nulls don't count; without values all quantiles are null.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(F.count("*").alias("n"))
    # The counts are summed up along with the bounds, so that both come from one pass over the values.
    known = counts.agg(F.struct(F.percentile_approx("v", [i / ranges for i in range(ranges)], 10 * ranges).alias("bounds"),
                                F.sum("n").alias("total"))).scalar()
    dealt = (counts.withColumn("known", known).withColumn("range", last_at_most(F.col("known.bounds"), F.col("v")))
             .withColumn("total", F.col("known.total")).drop("known"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = dealt.groupBy("range").agg(F.sum("n").alias("n"), F.first("total").alias("total")).select(
        F.struct("range").alias("of"), before.alias("before"), (before + F.col("n")).alias("after"), "total")
    ranks = [p * (F.col("total") - 1) for p in shares]
    wanted = F.lit(False)
    for rank in ranks:
        wanted = wanted | ((F.floor(rank) < F.col("after")) & (F.ceil(rank) >= F.col("before")))
    # At most two ranges for each share are left.
    held = dealt.drop("total").join(F.broadcast(sizes.filter(wanted)), F.struct("range") == F.col("of"))
    in_order = Window.partitionBy("range").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = held.withColumn("end", F.col("before") + F.sum("n").over(in_order)).withColumn(
        "start", F.col("end") - F.col("n"))

    def at(rank):
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("end")), F.col("v").cast("double")))

    found = placed.agg(F.max("total").alias("total"), *(
        column for i, rank in enumerate(ranks)
        for column in (at(F.floor(rank)).alias(f"low{i}"), at(F.ceil(rank)).alias(f"high{i}"))))
    return found.select(*((F.col(f"low{i}") + (rank - F.floor(rank)) * (F.col(f"high{i}") - F.col(f"low{i}"))).alias(f"q{i}")
                          for i, rank in enumerate(ranks)))
