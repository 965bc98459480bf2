"""Places of rows in order within their groups, counted from 0 without gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.scratch import saved


def with_places(rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with ``place``: how many rows of the same group come before each by ``order``, nulls first.

    The rows are sorted into ranges and written once (as ``name``), so that a
    group of any size is spread over many tasks. Only the number of rows of
    each group and range is summed up. Rows that are equal in all of
    ``order`` go in any order, which is then fixed.
    """
    by = [*groups, *order]
    ordered = saved(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                    .withColumn("row_number", F.monotonically_increasing_id()), name)
    # The upper bits of the row number are the range's.
    ordered = ordered.withColumn("range", F.shiftright("row_number", 33))
    parts = ordered.groupBy(*groups, "range").agg(F.min("row_number").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(F.struct(F.col("range"), *groups).alias("of"),
                          (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # Structs are equal where all their fields are, nulls included.
    return (ordered.join(shifts, F.struct(F.col("range"), *groups) == F.col("of"))
            .withColumn("place", F.col("row_number") + F.col("shift")).select(*rows.columns, "place"))
