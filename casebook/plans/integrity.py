"""Checks of the links between the raw tables, made before reports join them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.plans.interests import interest_number
from casebook.sources.tables import read_table

# Each column that refers to another table, and the column that it refers to.
LINKS = {
    "site_events.page_id": "page_hierarchy.page_id",
    "site_events.cookie_id": "users.cookie_id",
    "basket_lines.prod_id": "product_details.product_id",
    "interest_metrics.interest_id": "interest_map.id",
    "runner_orders.order_id": "pizza_orders.order_id",
    "runner_orders.runner_id": "runners.runner_id",
    "pizza_orders.pizza_id": "pizza_menu.item_id",
    "customer_transactions.customer_id": "customer_nodes.customer_id",
}


def _key(field: str) -> Column:
    """The text by which a column's values are compared; null for values that take no part."""
    if field == "interest_metrics.interest_id":
        # Ids typed as text are compared as numbers; text that is no number matches nothing.
        return F.coalesce(interest_number("interest_id").cast("string"), "interest_id")
    if field == "pizza_menu.item_id":
        return F.when(F.col("item_type") == "pizza", F.col("item_id")).cast("string")
    return F.col(field.split(".")[1]).cast("string")


def audit_key_links(spark: SparkSession, root: str) -> DataFrame:
    """For each link between tables: rows without a key or a partner, and keys that are never used.

    The keys of all links, from both of their sides, are counted in one
    grouping. No tables are joined, and a key that fills much of a table
    is combined before it is shuffled. A link between empty tables has zeros.
    """
    uses: dict[str, list[Column]] = {}
    for link, partner in LINKS.items():
        for field in (link, partner):
            uses.setdefault(field.split(".")[0], []).append(F.struct(
                F.lit(link).alias("link"), F.lit(field == link).alias("refers"), _key(field).alias("key")))
    # A null key on the side referred to counts nowhere, but keeps its link in the result.
    every_link = spark.range(1).select(
        F.explode(F.array(*map(F.lit, LINKS))).alias("link"), F.lit(False).alias("refers"), F.lit(None).cast("string").alias("key"))
    keys = reduce(DataFrame.union, (
        read_table(spark, root, table).select(F.inline(F.array(*columns))) for table, columns in uses.items()), every_link)
    counted = keys.groupBy("link", "key").agg(F.count_if("refers").alias("rows"), F.max(~F.col("refers")).alias("known"))
    rows, missing = F.col("rows"), F.col("key").isNull()
    orphan = ~missing & ~F.col("known")

    def total(holds: Column) -> Column:
        return F.sum(F.when(holds, rows).otherwise(0))

    return counted.groupBy("link").agg(
        F.sum(rows).alias("total_rows"), total(missing).alias("null_rows"), total(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"), F.count_if(~missing & (rows == 0)).alias("unused_keys"))
