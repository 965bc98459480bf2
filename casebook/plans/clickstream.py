"""Clickstream analytics for an online shop: visits, funnels, campaigns.

``site_events`` has one row per tracked event; rows delivered twice repeat
exactly and count once. Event types: 1 page view, 2 add to cart, 3 purchase,
4 ad impression, 5 ad click. ``page_hierarchy`` maps pages to products and
categories; ``campaigns`` holds dated campaigns over product-id ranges.

Visit-level aggregates group by ``visit_id`` after the exact-duplicate pass;
both are partial (map-side) aggregations, so a crawler's very long visits are
combined before the shuffle rather than landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.rounding import pct_half_up, ratio_half_up
from casebook.operators.dimensions import checked_broadcast
from casebook.operators.intervals import attach_first_interval, attach_intervals
from casebook.operators.ranking import rank_within, rows_at_extreme
from casebook.sources.storage import output_path, write_and_read
from casebook.sources.tables import read_table

# Event type codes and their display names.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression", 5: "Ad Click"}
PAGE_VIEW, CART_ADD, PURCHASE, IMPRESSION, AD_CLICK = 1, 2, 3, 4, 5
CHECKOUT_PAGE = "Checkout"
# Base-2 logarithm of the number of buckets in a daily summary of users.
SKETCH_SIZE = 14


def event_name(code: F.Column) -> F.Column:
    """Display name of an event type code; null for unknown codes."""
    expr = F.lit(None).cast("string")
    for k, v in reversed(list(EVENT_NAMES.items())):
        expr = F.when(code == k, F.lit(v)).otherwise(expr)
    return expr


def _events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct event rows (re-delivered duplicates removed)."""
    return read_table(spark, root, "site_events").distinct()


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_hierarchy")


def _campaigns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaigns")


def _type(t: int) -> F.Column:
    return F.col("event_type") == t


# ---------------------------------------------------------------- ingest

def click_ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean, named event table and its quarantine; return the clean table.

    Distinct rows only; a row is valid when its type is 1-5 and its page exists
    in the page hierarchy. Whole-table overwrites make reruns idempotent.
    """
    ev = _events(spark, root)
    pages = checked_broadcast(_pages(spark, root).select(F.col("page_id").alias("__pid")).distinct())
    checked = ev.join(pages, ev.page_id == pages.__pid, "left")
    reason = (F.when(~F.col("event_type").between(1, 5) | F.col("event_type").isNull(),
                     F.lit("unknown event type"))
              .when(F.col("page_id").isNull(), F.lit("missing page"))
              .when(F.col("__pid").isNull(), F.lit("unknown page")))
    checked = checked.withColumn("reject_reason", reason).drop("__pid")
    write_and_read(spark, checked.filter(F.col("reject_reason").isNotNull()),
                   output_path(spark, root, "event_quarantine"))
    clean = (checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
             .withColumn("event_name", event_name(F.col("event_type"))))
    return write_and_read(spark, clean, output_path(spark, root, "events_clean"))


# ---------------------------------------------------------------- visits

def visit_summary(events: DataFrame, pages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per visit: counts, purchase flag, campaign and ordered cart contents.

    ``events`` must already be distinct. Cart contents are collected from cart
    adds only (bounded by a visit's basket, not its length) and ordered by
    sequence number, event time, page id. The campaign is the one whose
    inclusive period holds the visit start; overlaps go to the latest start,
    then the lowest id.
    """
    names = checked_broadcast(pages.select(F.col("page_id").alias("__pid"), "page_name"))
    ev = events.join(names, events.page_id == names.__pid, "left")
    cart_item = F.when(_type(CART_ADD) & F.col("__pid").isNotNull(),
                       F.struct("sequence_number", "event_time", "page_id", "page_name"))
    per = ev.groupBy("visit_id").agg(
        F.min("cookie_id").alias("cookie_id"),
        F.min("event_time").alias("visit_start_time"),
        F.count_if(_type(PAGE_VIEW)).alias("page_views"),
        F.count_if(_type(CART_ADD)).alias("cart_adds"),
        F.max(_type(PURCHASE).cast("int")).alias("purchase"),
        F.count_if(_type(IMPRESSION)).alias("impressions"),
        F.count_if(_type(AD_CLICK)).alias("clicks"),
        F.array_sort(F.collect_list(cart_item)).alias("__cart"),
    )
    per = per.withColumn("cart_products", F.when(
        F.size("__cart") > 0, F.array_join(F.transform("__cart", lambda s: s["page_name"]), ", ")))
    camp = campaigns.select(
        F.col("campaign_id").alias("__cid"), F.col("campaign_name"),
        F.col("start_date").alias("__cs"), F.col("end_date").alias("__ce"))
    with_camp = attach_first_interval(per, "visit_start_time", camp, "__cs", "__ce",
                                      [F.col("__cs").desc(), F.col("__cid")])
    return with_camp.select(
        "visit_id", "cookie_id", "visit_start_time", "page_views", "cart_adds",
        F.coalesce("purchase", F.lit(0)).cast("int").alias("purchase"), "campaign_name",
        "impressions", "clicks", "cart_products")


def _visit_summary(spark: SparkSession, root: str) -> DataFrame:
    return visit_summary(_events(spark, root), _pages(spark, root), _campaigns(spark, root))


def click_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write the visit summary table and return it."""
    return write_and_read(spark, _visit_summary(spark, root),
                          output_path(spark, root, "visit_summary"))


def click_campaign_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rate by campaign and ad exposure, and uplift over unexposed visits."""
    vs = _visit_summary(spark, root)
    exposure = (F.when(F.col("clicks") > 0, F.lit("click"))
                .when(F.col("impressions") > 0, F.lit("impression")).otherwise(F.lit("none")))
    per = vs.groupBy("campaign_name", exposure.alias("exposure")).agg(
        F.count("*").alias("visits"), F.sum("purchase").cast("long").alias("purchase_visits"))
    per = per.withColumn("purchase_rate_pct",
                         F.lit(100.0) * F.col("purchase_visits") / F.col("visits"))
    base = per.filter(F.col("exposure") == "none").select(
        F.col("campaign_name").alias("__cn"), F.col("purchase_rate_pct").alias("__base"))
    joined = per.join(base, per.campaign_name.eqNullSafe(base.__cn), "left")
    return joined.select("campaign_name", "exposure", "visits", "purchase_visits",
                         "purchase_rate_pct",
                         (F.col("purchase_rate_pct") - F.col("__base")).alias("uplift_pct"))


def click_campaign_users(spark: SparkSession, root: str) -> DataFrame:
    """Activity of each campaign's registered users, those who saw one of its ads apart from those who saw none.

    A user with an ad in any visit counts as exposed in all of the campaign's visits.
    Visits are summed by cookie before they meet the users, so a crawler's
    many visits are one row when cookies are joined.
    """
    visits = _visit_summary(spark, root).filter(F.col("campaign_name").isNotNull())
    sums = ("visits", "page_views", "cart_adds", "purchases")
    by_cookie = visits.groupBy("campaign_name", "cookie_id").agg(
        F.max(F.col("impressions") > 0).alias("exposed"), F.count("*").alias("visits"),
        F.sum("page_views").alias("page_views"), F.sum("cart_adds").alias("cart_adds"),
        F.sum("purchase").alias("purchases"))
    owners = read_table(spark, root, "users").select("user_id", "cookie_id").distinct()
    by_user = by_cookie.join(owners, "cookie_id").groupBy("campaign_name", "user_id").agg(
        F.max("exposed").alias("exposed"), *(F.sum(c).alias(c) for c in sums))
    groups = by_user.groupBy("campaign_name", "exposed").agg(
        F.count("*").alias("users"), *(F.sum(c).alias(c) for c in sums),
        F.count_if(F.col("purchases") > 0).alias("buyers"))
    users = F.col("users")
    return groups.select(
        "campaign_name", "exposed", "users", "visits", (F.col("page_views") / users).alias("views_per_user"),
        (F.col("cart_adds") / users).alias("cart_adds_per_user"),
        (F.col("purchases") / users).alias("purchases_per_user"), (100 * F.col("buyers") / users).alias("buyer_pct"))


def click_ad_attribution(spark: SparkSession, root: str, within_days: int = 30) -> DataFrame:
    """Purchases credited to the same user's latest ad click of the last ``within_days``, by the click's campaign.

    Users are followed across visits and browsers. Time is cut into blocks as
    long as a click counts, and a click is looked up from its own block and the
    next, so even a user with very many events is spread over many tasks.
    Clicks outside all campaigns have a row without a campaign.
    """
    owners = read_table(spark, root, "users").select("user_id", "cookie_id").distinct()
    block = F.floor(F.unix_date(F.to_date("event_time")) / within_days)
    seen_from = F.when(_type(AD_CLICK), F.array(block, block + 1)).otherwise(F.array(block))
    events = (_events(spark, root).filter(F.col("event_type").isin(PURCHASE, AD_CLICK)).join(owners, "cookie_id")
              .select("user_id", "visit_id", "event_type", "event_time", F.posexplode(seen_from).alias("repeat", "block")))
    # Events of the same moment count as earlier, too.
    so_far = Window.partitionBy("user_id", "block").orderBy("event_time")
    latest = F.max(F.when(_type(AD_CLICK), F.col("event_time"))).over(so_far)
    credited = events.withColumn("click_time", latest).filter(
        (F.col("repeat") == 0) & (F.col("event_time") <= F.col("click_time") + F.make_dt_interval(F.lit(within_days))))
    periods = _campaigns(spark, root).select("campaign_id", "campaign_name", "start_date", "end_date")
    placed = attach_first_interval(credited, "click_time", periods, "start_date", "end_date",
                                   [F.col("start_date").desc(), F.col("campaign_id")])
    campaign = ["campaign_id", "campaign_name"]
    by_visit = placed.groupBy(*campaign, "user_id", "visit_id").agg(
        F.count_if(_type(AD_CLICK)).alias("clicks"), F.count_if(_type(PURCHASE)).alias("purchases"))
    clicks_of_visit = F.sum("clicks").over(Window.partitionBy("visit_id"))
    returned = F.when(clicks_of_visit == 0, F.col("purchases")).otherwise(0)
    by_user = by_visit.withColumn("return_purchases", returned).groupBy(*campaign, "user_id").agg(
        *(F.sum(c).alias(c) for c in ("clicks", "purchases", "return_purchases")))
    return by_user.groupBy(*campaign).agg(
        F.sum("clicks").alias("clicks"), F.count_if(F.col("clicks") > 0).alias("clickers"),
        F.sum("purchases").alias("purchases"), F.count_if(F.col("purchases") > 0).alias("buyers"),
        F.sum("return_purchases").alias("return_purchases"))


# ---------------------------------------------------------------- funnels

def product_funnel(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per product page: views, cart adds, and cart adds purchased or abandoned.

    A cart add counts as purchased when its visit has any purchase event. The
    purchase test is a semi join of cart adds against purchasing visits, both
    small filtered sides; long view-only visits never enter it.
    """
    on_page = events.filter(F.col("page_id").isNotNull())
    per_page = (on_page.filter(F.col("event_type").isin(PAGE_VIEW, CART_ADD))
                .groupBy("page_id")
                .agg(F.count_if(_type(PAGE_VIEW)).alias("views"),
                     F.count_if(_type(CART_ADD)).alias("cart_adds")))
    buyers = events.filter(_type(PURCHASE)).select("visit_id").distinct()
    bought = (on_page.filter(_type(CART_ADD)).join(buyers, "visit_id", "left_semi")
              .groupBy("page_id").agg(F.count("*").alias("purchased")))
    products = pages.filter(F.col("product_id").isNotNull()).select(
        "page_id", "product_id", F.col("page_name").alias("product_name"), "product_category")
    out = products.join(per_page, "page_id", "left").join(bought, "page_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "product_id", "product_name", "product_category",
        F.coalesce("views", zero).alias("views"),
        F.coalesce("cart_adds", zero).alias("cart_adds"),
        F.coalesce("purchased", zero).alias("purchased"),
        (F.coalesce("cart_adds", zero) - F.coalesce("purchased", zero)).alias("abandoned"))


def _funnel(spark: SparkSession, root: str) -> DataFrame:
    return product_funnel(_events(spark, root), _pages(spark, root))


def click_product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Write the product funnel table and return it."""
    return write_and_read(spark, _funnel(spark, root), output_path(spark, root, "product_funnel"))


def click_category_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The product funnel's views, cart adds, purchases and abandons summed per category."""
    return (_funnel(spark, root).filter(F.col("product_category").isNotNull())
            .groupBy("product_category")
            .agg(*[F.sum(c).cast("long").alias(c)
                   for c in ("views", "cart_adds", "purchased", "abandoned")]))


def click_funnel_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Products holding the maximum of views, of cart adds, and of purchases."""
    f = _funnel(spark, root)
    long = f.select("product_id", "product_name", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
        for m in ("views", "cart_adds", "purchased")])).alias("mv"))
    long = long.select("mv.measure", "product_id", "product_name", "mv.value")
    return rows_at_extreme(long, "value", by=["measure"])


def _best_ratio(f: DataFrame, num: str, den: str, pct_col: str) -> DataFrame:
    scored = f.withColumn(pct_col, pct_half_up(F.col(num), F.col(den)))
    return rows_at_extreme(scored, pct_col).select("product_id", "product_name", num, den, pct_col)


def click_most_abandoned(spark: SparkSession, root: str) -> DataFrame:
    """Products with the highest rounded share of cart adds abandoned, ties kept."""
    return _best_ratio(_funnel(spark, root), "abandoned", "cart_adds", "abandon_pct")


def click_best_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Products with the highest rounded view-to-purchase conversion, ties kept."""
    return _best_ratio(_funnel(spark, root), "purchased", "views", "conversion_pct")


def click_funnel_rates(spark: SparkSession, root: str) -> DataFrame:
    """Mean view-to-cart and cart-to-purchase rates over products, and complements."""
    f = _funnel(spark, root)
    v2c = F.avg(F.when(F.col("views") > 0, F.lit(100.0) * F.col("cart_adds") / F.col("views")))
    c2p = F.avg(F.when(F.col("cart_adds") > 0,
                       F.lit(100.0) * F.col("purchased") / F.col("cart_adds")))
    out = f.agg(v2c.alias("view_to_cart_pct"), c2p.alias("cart_to_purchase_pct"))
    return out.withColumns({
        "view_dropoff_pct": F.lit(100.0) - F.col("view_to_cart_pct"),
        "cart_dropoff_pct": F.lit(100.0) - F.col("cart_to_purchase_pct"),
    })


def click_top_products_by_purchase(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Products ranked in the top ``n`` by purchased cart adds (gaps after ties)."""
    f = _funnel(spark, root).select("product_id", "product_name", "purchased")
    return rank_within(f, [F.col("purchased").desc()], n, rank_col="purchase_rank").withColumn(
        "purchase_rank", F.col("purchase_rank").cast("int"))


def click_campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign products label: stage counts of events strictly inside its period."""
    ev = _events(spark, root).filter(F.col("event_type").isin(PAGE_VIEW, CART_ADD, PURCHASE))
    camp = _campaigns(spark, root).select(
        "products", F.col("start_date").alias("__cs"), F.col("end_date").alias("__ce"))
    inside = attach_intervals(ev.select("event_time", "event_type"), "event_time", camp,
                              "__cs", "__ce", strict=True)
    per = inside.groupBy("products").agg(
        F.count_if(_type(PAGE_VIEW)).alias("views"),
        F.count_if(_type(CART_ADD)).alias("cart_adds"),
        F.count_if(_type(PURCHASE)).alias("purchases"))
    return (per.filter((F.col("views") > 0) & (F.col("cart_adds") > 0) & (F.col("purchases") > 0))
            .withColumn("abandoned", F.col("cart_adds") - F.col("purchases")))


# ---------------------------------------------------------------- traffic

def click_monthly_visits(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visits with an event in each calendar month."""
    ev = read_table(spark, root, "site_events")
    return ev.groupBy(F.trunc(F.to_date("event_time"), "month").alias("month_start")).agg(
        F.count_distinct("visit_id").alias("visits"))


def click_monthly_uniques(spark: SparkSession, root: str) -> DataFrame:
    """Distinct registered users with an event in each calendar month; cookies that belong to nobody don't count.

    Events are reduced to months and cookies before the users are joined.
    """
    month = F.trunc(F.to_date("event_time"), "month").alias("month_start")
    active = read_table(spark, root, "site_events").select(month, "cookie_id").distinct()
    owners = read_table(spark, root, "users").select("user_id", "cookie_id").distinct()
    return active.join(owners, "cookie_id").groupBy("month_start").agg(
        F.count_distinct("user_id").alias("unique_users"))


def daily_user_sketches(events: DataFrame, users: DataFrame) -> DataFrame:
    """One row per day with active users: a small summary of who they were, which merges with other days'."""
    active = events.select(F.to_date("event_time").alias("day"), "cookie_id").distinct()
    owners = users.select("user_id", "cookie_id").distinct()
    return active.join(owners, "cookie_id").groupBy("day").agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"))


def active_users(sketches: DataFrame, days: int) -> DataFrame:
    """Estimated number of users active in the ``days`` that end with each day, from ``daily_user_sketches``.

    The standard error is 0.8 percent, and small numbers are nearly exact.
    """
    counted_on = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    spread = sketches.select("users", "day", counted_on).select(
        F.date_add("day", F.col("later")).alias("day"), "users")
    return spread.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users"))


def click_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Write daily summaries of the users, and estimate from them the daily, weekly and monthly active ones."""
    sketches = write_and_read(
        spark, daily_user_sketches(read_table(spark, root, "site_events"), read_table(spark, root, "users")),
        output_path(spark, root, "daily_users"))
    ends = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    out = ends.filter("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    for name, days in (("daily_users", 1), ("weekly_users", 7), ("monthly_users", 30)):
        counts = active_users(sketches, days).withColumnRenamed("users", name)
        out = out.join(counts, "day", "left").fillna(0.0, name)
    return out


def click_users(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct registered users."""
    return read_table(spark, root, "users").agg(F.count_distinct("user_id").alias("users"))


def click_cookies_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Users with events, and how many cookies with events they have on average.

    Cookies that belong to no user, such as a crawler's, don't count. Events
    are reduced to their cookies first, so a very active cookie is one row.
    """
    active = read_table(spark, root, "site_events").select("cookie_id").distinct()
    owned = read_table(spark, root, "users").select("user_id", "cookie_id").distinct().join(active, "cookie_id")
    totals = owned.groupBy("user_id").agg(F.count("*").alias("cookies")).agg(
        F.count("*").alias("users"), F.sum("cookies").alias("__c"))
    return totals.select("users", ratio_half_up(F.col("__c"), F.col("users")).alias("avg_cookies"))


def click_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per event type, with the type's display name."""
    per = _events(spark, root).groupBy("event_type").agg(F.count("*").alias("events"))
    return per.select("event_type", event_name(F.col("event_type")).alias("event_name"), "events")


def click_purchase_visit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Visits, visits with a purchase, and their share."""
    per = read_table(spark, root, "site_events").groupBy("visit_id").agg(
        F.max(_type(PURCHASE).cast("int")).alias("p"))
    agg = per.agg(F.count("*").alias("visits"), F.count_if(F.col("p") == 1).alias("purchase_visits"))
    return agg.withColumn("purchase_pct", pct_half_up(F.col("purchase_visits"), F.col("visits")))


def click_checkout_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Share of all visits viewing the checkout page without purchasing."""
    ev = read_table(spark, root, "site_events")
    checkout = checked_broadcast(_pages(spark, root).filter(F.col("page_name") == CHECKOUT_PAGE)
                                 .select(F.col("page_id").alias("__ck")).distinct())
    flagged = ev.join(checkout, ev.page_id == checkout.__ck, "left")
    per = flagged.groupBy("visit_id").agg(
        F.max((_type(PAGE_VIEW) & F.col("__ck").isNotNull()).cast("int")).alias("c"),
        F.max(_type(PURCHASE).cast("int")).alias("p"))
    agg = per.agg(F.count("*").alias("visits"),
                  F.count_if((F.col("c") == 1) & (F.col("p") == 0)).alias("checkout_no_purchase"))
    return agg.withColumn("dropoff_pct", pct_half_up(F.col("checkout_no_purchase"), F.col("visits")))


def click_top_pages(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The pages ranked in the top ``n`` by distinct page views, ties kept."""
    views = (_events(spark, root).filter(_type(PAGE_VIEW) & F.col("page_id").isNotNull())
             .groupBy("page_id").agg(F.count("*").alias("views")))
    top = rank_within(views, [F.col("views").desc()], n, rank_col="page_rank")
    names = checked_broadcast(_pages(spark, root).select("page_id", "page_name"))
    return top.join(names, "page_id", "left").select(
        "page_id", "page_name", "views", F.col("page_rank").cast("int").alias("page_rank"))


def click_category_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct page views and cart adds per product category."""
    pages = _pages(spark, root).filter(F.col("product_category").isNotNull())
    per_page = (_events(spark, root).filter(F.col("event_type").isin(PAGE_VIEW, CART_ADD))
                .groupBy("page_id").agg(F.count_if(_type(PAGE_VIEW)).alias("v"),
                                        F.count_if(_type(CART_ADD)).alias("c")))
    joined = pages.join(per_page, "page_id", "left")
    return joined.groupBy("product_category").agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("page_views"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("cart_adds"))


def click_daily_cookies_approx(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct cookies per day (about 1% relative error)."""
    ev = read_table(spark, root, "site_events")
    return ev.groupBy(F.to_date("event_time").alias("event_day")).agg(
        F.approx_count_distinct("cookie_id", rsd=0.01).cast("double").alias("estimated_cookies"))
