"""Market-basket operators: how often item combinations occur together.

A basket is the *set* of distinct items of one transaction. Work is kept
bounded by the item catalogue, not by the data:

1. (basket, item) pairs are deduplicated, so repeated lines count once;
2. each basket becomes its sorted item set (at most the catalogue size);
3. identical baskets are counted once with a weight - at scale millions of
   transactions collapse to the distinct item sets actually seen;
4. only ordered combinations a < b < c of each distinct set are generated,
   with JVM-side array functions, and their weights summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.ranking import rows_at_extreme


def _combinations(items: Column, n: Column, size: int) -> Column:
    """Array of structs item_1..item_size over index tuples i1 < i2 < ... of ``items``."""

    def level(depth: int, prev: Column | None, chosen: list[Column]) -> Column:
        lo = F.lit(0) if prev is None else prev + 1
        hi = n - 1 - (size - depth)
        def body(idx: Column) -> Column:
            picked = [*chosen, idx]
            if depth == size:
                return F.struct(*[F.element_at(items, i + 1).alias(f"item_{k + 1}")
                                  for k, i in enumerate(picked)])
            return level(depth + 1, idx, picked)
        rng = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
        inner = F.transform(rng, body)
        return inner if depth == size else F.flatten(inner)

    return level(1, None, [])


def combination_counts(pairs: DataFrame, basket: str, item: str, size: int = 3) -> DataFrame:
    """Count baskets containing each combination of ``size`` distinct items.

    Returns item_1 < ... < item_size (ascending, binary order) and frequency.
    """
    sets = (pairs.select(basket, item).where(F.col(item).isNotNull()).distinct()
            .groupBy(basket).agg(F.array_sort(F.collect_list(item)).alias("items")))
    weighted = (sets.where(F.size("items") >= size)
                .groupBy("items").agg(F.count("*").alias("weight")))
    n = F.size("items")
    combos = weighted.select(
        F.explode(_combinations(F.col("items"), n, size)).alias("c"), "weight")
    keys = [f"item_{k + 1}" for k in range(size)]
    return (combos.select(*[F.col(f"c.{k}").alias(k) for k in keys], "weight")
            .groupBy(*keys).agg(F.sum("weight").cast("long").alias("frequency")))


def top_combination(pairs: DataFrame, basket: str, item: str, size: int = 3) -> DataFrame:
    """Every combination of ``size`` items with the highest basket frequency (ties kept)."""
    return rows_at_extreme(combination_counts(pairs, basket, item, size), "frequency")
