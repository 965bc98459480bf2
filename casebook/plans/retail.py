"""Retail basket analytics: sales totals, transactions, products, baskets.

Inputs are ``basket_lines`` (one row per product line of a transaction; every
row is a real line, repeats included) and the small ``product_details``
dimension. Revenue is gross (``qty * price``); discount money is
``qty * price * discount / 100``, which has at most two decimals and is kept
as an exact decimal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.rounding import pct_half_up, ratio_half_up
from casebook.operators.baskets import top_combination
from casebook.operators.dimensions import checked_broadcast
from casebook.operators.quantiles import exact_quantiles
from casebook.operators.ranking import rows_at_extreme
from casebook.operators.shares import share_of_total
from casebook.sources.storage import output_path, write_and_read
from casebook.sources.tables import read_table

MONEY = "decimal(18,2)"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "basket_lines")


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_details")


def _revenue() -> F.Column:
    return (F.col("qty").cast("long") * F.col("price")).cast("long")


def _discount_cents() -> F.Column:
    """Discount money in hundredths: qty * price * discount (whole number)."""
    return F.col("qty").cast("long") * F.col("price") * F.col("discount")


def _cents_to_money(c: F.Column) -> F.Column:
    return (c.cast("decimal(38,0)") / F.lit(100)).cast(MONEY)


def known_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of products present in ``products``, with their attributes."""
    dims = products.withColumnRenamed("price", "list_price")
    return lines.join(checked_broadcast(dims), lines.prod_id == dims.product_id, "inner")


# ---------------------------------------------------------------- ingest

def enrich_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with line_total, discount_amount and product attributes.

    Lines of products missing from ``products`` keep null attributes and
    ``known_product = false``; no line is dropped or duplicated (product ids
    are unique in the dimension).
    """
    dims = products.select(
        F.col("product_id").alias("__pid"), "product_name", "segment_name", "category_name")
    joined = lines.join(checked_broadcast(dims), lines.prod_id == dims.__pid, "left")
    return joined.select(
        "txn_id", "prod_id", "qty", "price", "discount", "member", "start_txn_time",
        _revenue().alias("line_total"),
        _cents_to_money(_discount_cents()).alias("discount_amount"),
        "product_name", "segment_name", "category_name",
        F.col("__pid").isNotNull().alias("known_product"),
    )


def retail_ingest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the enriched line table for ``root`` and return it."""
    enriched = enrich_lines(_lines(spark, root), _products(spark, root))
    return write_and_read(spark, enriched, output_path(spark, root, "retail_lines"))


# ---------------------------------------------------------------- totals

def high_level(lines: DataFrame) -> DataFrame:
    """Total quantity, gross revenue and exact total discount over all lines."""
    return lines.agg(
        F.sum("qty").cast("long").alias("total_qty"),
        F.sum(_revenue()).cast("long").alias("gross_revenue"),
        _cents_to_money(F.sum(_discount_cents())).alias("total_discount"),
    )


def retail_high_level(spark: SparkSession, root: str) -> DataFrame:
    """Total quantity, gross revenue and exact discount over all lines."""
    return high_level(_lines(spark, root))


def _per_transaction(lines: DataFrame) -> DataFrame:
    return lines.groupBy("txn_id").agg(
        F.count_distinct("prod_id").alias("unique_products"),
        F.sum(_revenue()).alias("revenue"),
        F.sum(_discount_cents()).alias("discount_cents"),
        F.max("member").alias("member"),
    )


def transaction_stats(lines: DataFrame) -> DataFrame:
    """Transaction count and per-transaction means (exact, half up to 2 places)."""
    per_txn = _per_transaction(lines)
    totals = per_txn.agg(
        F.count("*").alias("transactions"),
        F.sum("unique_products").alias("u"),
        F.sum("revenue").alias("r"),
        F.sum("discount_cents").alias("d"),
    )
    n = F.col("transactions")
    return totals.select(
        "transactions",
        ratio_half_up(F.col("u"), n).alias("avg_unique_products"),
        ratio_half_up(F.col("r"), n).alias("avg_revenue"),
        ratio_half_up(F.col("d"), n * 100).alias("avg_discount"),
    )


def retail_transaction_stats(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and per-transaction means of products, revenue and discount."""
    return transaction_stats(_lines(spark, root))


def retail_revenue_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated quartiles of transaction revenue."""
    per_txn = _lines(spark, root).groupBy("txn_id").agg(F.sum(_revenue()).alias("revenue"))
    return exact_quantiles(per_txn, "revenue", [0.25, 0.5, 0.75]).toDF("p25", "p50", "p75")


def retail_revenue_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of transaction revenue (rank error well under 1%)."""
    per_txn = _lines(spark, root).groupBy("txn_id").agg(F.sum(_revenue()).alias("revenue"))
    q = F.percentile_approx("revenue", [0.25, 0.5, 0.75], 10_000)
    return per_txn.agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("p25"),
        F.col("q")[1].cast("long").alias("p50"),
        F.col("q")[2].cast("long").alias("p75"),
    )


def member_split(lines: DataFrame) -> DataFrame:
    """Share of distinct transactions per member value (true wins over false)."""
    per_txn = lines.groupBy("txn_id").agg(F.max("member").alias("member"))
    counts = per_txn.groupBy("member").agg(F.count("*").alias("transactions"))
    return share_of_total(counts, "transactions")


def retail_member_split(spark: SparkSession, root: str) -> DataFrame:
    """Share of transactions by member flag (true wins when lines disagree)."""
    return member_split(_lines(spark, root))


def retail_member_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Mean transaction revenue for members, non-members and unknown."""
    per_txn = _per_transaction(_lines(spark, root))
    out = per_txn.groupBy("member").agg(
        F.count("*").alias("transactions"), F.sum("revenue").alias("__r"))
    return out.select("member", "transactions",
                      ratio_half_up(F.col("__r"), F.col("transactions")).alias("avg_revenue"))


# ---------------------------------------------------------------- products

def _product_totals(known: DataFrame) -> DataFrame:
    return known.groupBy(
        "product_id", "product_name", "segment_id", "segment_name", "category_id",
        "category_name",
    ).agg(
        F.sum("qty").cast("long").alias("total_qty"),
        F.sum(_revenue()).cast("long").alias("revenue"),
        F.sum(_discount_cents()).alias("discount_cents"),
    )


def _known_totals(spark: SparkSession, root: str) -> DataFrame:
    return _product_totals(known_lines(_lines(spark, root), _products(spark, root)))


def retail_top_products(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` products with the highest gross revenue (ties by product_id)."""
    totals = _known_totals(spark, root)
    return (totals.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
            .limit(n).select("product_id", "product_name", "revenue"))


def retail_product_avg_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Mean quantity per line of each known product, half up to 2 places."""
    per = known_lines(_lines(spark, root), _products(spark, root)).groupBy(
        "product_id", "product_name").agg(F.sum("qty").alias("__q"), F.count("*").alias("lines"))
    return per.select("product_id", "product_name", "lines",
                      ratio_half_up(F.col("__q"), F.col("lines")).alias("avg_quantity"))


def _level_totals(totals: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return totals.groupBy(id_col, name_col).agg(
        F.sum("total_qty").cast("long").alias("total_qty"),
        F.sum("revenue").cast("long").alias("revenue"),
        _cents_to_money(F.sum("discount_cents")).alias("discount"),
    )


def retail_segment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, revenue and discount per product segment."""
    return _level_totals(_known_totals(spark, root), "segment_id", "segment_name")


def retail_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, revenue and discount per product category."""
    return _level_totals(_known_totals(spark, root), "category_id", "category_name")


def _best_sellers(totals: DataFrame, id_col: str, name_col: str) -> DataFrame:
    best = rows_at_extreme(totals, "total_qty", by=[id_col])
    return best.select(id_col, name_col, "product_id", "product_name", "total_qty")


def retail_segment_best_seller(spark: SparkSession, root: str) -> DataFrame:
    """Best-selling products by quantity in each segment, ties kept."""
    return _best_sellers(_known_totals(spark, root), "segment_id", "segment_name")


def retail_category_best_seller(spark: SparkSession, root: str) -> DataFrame:
    """Best-selling products by quantity in each category, ties kept."""
    return _best_sellers(_known_totals(spark, root), "category_id", "category_name")


def retail_product_share(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of its segment's revenue."""
    totals = _known_totals(spark, root).select(
        "segment_id", "segment_name", "product_id", "product_name", "revenue")
    return share_of_total(totals, "revenue", within=["segment_id"])


def retail_segment_share(spark: SparkSession, root: str) -> DataFrame:
    """Each segment's share of its category's revenue."""
    seg = _known_totals(spark, root).groupBy(
        "category_id", "category_name", "segment_id", "segment_name",
    ).agg(F.sum("revenue").cast("long").alias("revenue"))
    return share_of_total(seg, "revenue", within=["category_id"])


def retail_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of all revenue, unknown-product lines in the total."""
    lines = _lines(spark, root)
    total = lines.agg(F.sum(_revenue())).scalar()
    cat = (_product_totals(known_lines(lines, _products(spark, root)))
           .groupBy("category_name").agg(F.sum("revenue").cast("long").alias("revenue")))
    return cat.withColumn("pct", pct_half_up(F.col("revenue"), total))


def penetration(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of all transactions containing each known product."""
    all_txn = lines.agg(F.count_distinct("txn_id")).scalar()
    per = (known_lines(lines, products)
           .groupBy("product_id", "product_name")
           .agg(F.count_distinct("txn_id").alias("transactions")))
    return per.withColumn("penetration_pct", pct_half_up(F.col("transactions"), all_txn))


def retail_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Share of all transactions containing each product."""
    return penetration(_lines(spark, root), _products(spark, root))


def retail_top_triple(spark: SparkSession, root: str) -> DataFrame:
    """The three-product combinations found together in the most transactions."""
    known = known_lines(_lines(spark, root), _products(spark, root))
    items = known.select(F.col("txn_id").alias("basket"), F.col("product_name").alias("item"))
    return top_combination(items, "basket", "item", size=3).select(
        F.col("item_1").alias("product_1"), F.col("item_2").alias("product_2"),
        F.col("item_3").alias("product_3"), "frequency")


def retail_buying_rules(spark: SparkSession, root: str, least_pct: float = 1) -> DataFrame:
    """Rules that baskets with some products also hold a further one, with confidence and lift.

    Covers all sets of products that at least ``least_pct`` percent of the
    baskets hold together. Frequent sets are mined from prefix trees, in which
    equal baskets are one path before anything is shuffled.
    """
    baskets = known_lines(_lines(spark, root), _products(spark, root)).groupBy("txn_id").agg(
        F.collect_set("product_id").alias("items"))
    # A trace below the share, so that rounding doesn't leave out sets that have exactly this share.
    model = FPGrowth(minSupport=least_pct / 100 * (1 - 1e-12), minConfidence=0.0).fit(baskets)
    total = baskets.agg(F.count("*")).scalar()
    return model.associationRules.select(
        F.array_join(F.array_sort("antecedent"), ",").alias("if_bought"), F.col("consequent")[0].alias("then_bought"),
        F.round(F.col("support") * total).cast("long").alias("baskets"), "confidence", "lift")


# ---------------------------------------------------------------- monthly report

def monthly_report_rows(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The retail metrics of ``lines`` as (report, key, metric, value) rows.

    Lines are read once and summed by transaction and product; everything the
    reports show is a sum of these over all, by member flag, category or product.
    Metrics whose divisor is zero (null values) are omitted; empty input
    gives no rows.
    """
    items = lines.groupBy("txn_id", "prod_id").agg(
        F.max("member").alias("member"), F.sum("qty").alias("qty"), F.sum(_revenue()).alias("revenue"),
        F.sum(_discount_cents()).alias("cents"))
    same_txn = Window.partitionBy("txn_id")
    sums = ("txns", "pairs", "qty", "revenue", "cents")
    cube = (items.withColumns({"member": F.max("member").over(same_txn),
                               "first": F.row_number().over(same_txn.orderBy("prod_id")) == 1})
            .groupBy("member", "prod_id").agg(
                F.count_if("first").alias("txns"), F.count("*").alias("pairs"),
                *(F.sum(c).alias(c) for c in sums[2:])))
    names = products.select("product_id", "product_name", "category_id", "category_name")
    named = cube.join(checked_broadcast(names), cube.prod_id == names.product_id, "left")
    levels = [[], ["member"], ["category_id", "category_name"], ["product_id", "product_name"]]
    totals = named.groupingSets(levels, *(F.col(c) for level in levels for c in level)).agg(
        *(F.grouping(level[0]).alias(f"without_{level[0]}") for level in levels[1:]),
        *(F.sum(c).alias(c) for c in sums))
    by_member, by_category, by_product = (F.col(f"without_{level[0]}") == 0 for level in levels[1:])
    overall = ~(by_member | by_category | by_product)
    # There is one row for each member flag, category and product, and one for all.
    totals = totals.withColumn("all_txns", F.max(F.when(overall, F.col("txns"))).over(Window.partitionBy()))

    def metrics(holds: F.Column, report: str, key: F.Column, **values: F.Column) -> F.Column:
        return F.when(holds, F.array(*(
            F.struct(F.lit(report).alias("report"), key.alias("key"), F.lit(name).alias("metric"),
                     value.cast("double").alias("value")) for name, value in values.items())))

    txns, everything = F.col("txns"), F.lit("all")
    member = F.when(F.col("member"), "true").when(~F.col("member"), "false").otherwise("unknown")
    rows = F.array_compact(F.array(
        metrics(overall, "retail_high_level", everything, total_qty=F.col("qty"), gross_revenue=F.col("revenue"),
                total_discount=_cents_to_money(F.col("cents"))),
        metrics(overall, "retail_transaction_stats", everything, transactions=txns,
                avg_unique_products=ratio_half_up("pairs", txns), avg_revenue=ratio_half_up("revenue", txns),
                avg_discount=ratio_half_up("cents", txns * 100)),
        metrics(by_member, "retail_member_split", member, transactions=txns, pct=pct_half_up(txns, "all_txns")),
        metrics(by_category & F.col("category_id").isNotNull(), "retail_category_totals", F.col("category_name"),
                total_qty=F.col("qty"), revenue=F.col("revenue"), discount=_cents_to_money(F.col("cents"))),
        metrics(by_product & F.col("product_id").isNotNull(), "retail_penetration", F.col("product_name"),
                penetration_pct=pct_half_up("pairs", "all_txns"))))
    return totals.select(F.inline(F.flatten(rows))).filter(F.col("value").isNotNull())


def retail_monthly_report(spark: SparkSession, root: str,
                          month: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Write one month's report rows, replacing that month's earlier rows.

    Each month is a table of its own, so a month whose lines are gone becomes
    empty and the other months stay as they are.
    """
    first = dt.date(month.year, month.month, 1)
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    lines = _lines(spark, root).filter(
        (F.col("start_txn_time") >= F.lit(dt.datetime.combine(first, dt.time())))
        & (F.col("start_txn_time") < F.lit(dt.datetime.combine(nxt, dt.time()))))
    rows = monthly_report_rows(lines, _products(spark, root))
    return write_and_read(spark, rows, f"{output_path(spark, root, 'retail_monthly_report')}/{first:%Y-%m}")


# ---------------------------------------------------------------- product hierarchy

def flatten_hierarchy(hierarchy: DataFrame, prices: DataFrame) -> DataFrame:
    """Product-details rows from a category > segment > style tree and a price list.

    ``hierarchy`` is an adjacency list (id, parent_id, level_text, level_name)
    with level_name 'Category', 'Segment' or 'Style'; ids are unique within a
    level. ``prices`` maps style node ids to (product_id, price). The product
    name is '<style> <segment> - <category>'. Two equi-joins up the tree; every
    level is as large as the catalogue, never the sales.
    """
    def level(name: str, prefix: str) -> DataFrame:
        return hierarchy.filter(F.col("level_name") == name).select(
            F.col("id").alias(f"{prefix}_id"), F.col("parent_id").alias(f"{prefix}_parent"),
            F.col("level_text").alias(f"{prefix}_name"))

    styles, segments, cats = level("Style", "style"), level("Segment", "segment"), level("Category", "category")
    tree = (styles.join(segments, styles.style_parent == segments.segment_id)
            .join(cats, segments.segment_parent == cats.category_id))
    priced_tree = tree.join(prices.select(F.col("id").alias("style_id"), "product_id", "price"),
                            "style_id")
    return priced_tree.select(
        "product_id",
        F.concat_ws(" ", "style_name", "segment_name").alias("__n"),
        "category_id", "segment_id", "style_id", "category_name", "segment_name", "style_name",
        "price",
    ).select(
        "product_id", F.concat("__n", F.lit(" - "), "category_name").alias("product_name"),
        "category_id", "segment_id", "style_id", "category_name", "segment_name", "style_name",
        "price")
