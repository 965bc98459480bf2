"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 20


def sampled(df: DataFrame, rows: int, by: str, group: Column | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` (of each ``group``, if given), chosen by a hash of column ``by``.

    The same rows are chosen on every run. Smaller tables or groups are kept whole.
    """
    group = F.lit(0) if group is None else group
    sizes = df.groupBy(group.alias("g")).agg(F.count("*").alias("n")).filter("g IS NOT NULL").collect()
    if not sizes:
        return df.limit(0)
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["g"], min(1.0, rows / r["n"]))))
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(by)), F.lit(STEPS))
    return df.filter(place < share[group] * STEPS)
