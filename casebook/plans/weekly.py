"""Weekly sales panel: cleaning, calendar checks, shares and before/after impact.

``weekly_sales`` is an extract with one row per week, region, platform,
segment and customer type; ``week_date`` is 'd/M/yy' text. Exact repeats are
loading accidents and count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.dates import date_d_m_yy, week_from_jan1, weekday_name
from casebook.functions.rounding import pct_half_up, ratio_half_up
from casebook.functions.text import blank_to_null
from casebook.operators.before_after import before_after, window_flags
from casebook.operators.shares import share_of_total
from casebook.sources.storage import output_path, write_and_read
from casebook.sources.tables import read_table

EVENT_DATE = dt.date(2020, 6, 15)

# Segment codes: the last character gives the age band, the first the demographic.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}


def _lookup(key: F.Column, table: dict[str, str]) -> F.Column:
    expr = F.lit("unknown")
    for k, v in table.items():
        expr = F.when(key == k, F.lit(v)).otherwise(expr)
    return expr


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "weekly_sales").distinct()
    return raw.withColumn("__date", date_d_m_yy("week_date"))


def clean_weeks(parsed: DataFrame) -> DataFrame:
    """Typed, enriched rows of a parsed extract (rows with a parsed date only)."""
    seg = F.coalesce(blank_to_null("segment"), F.lit("unknown"))
    d = F.col("__date")
    return parsed.filter(d.isNotNull()).select(
        d.alias("week_date"),
        week_from_jan1(d).alias("week_number"),
        F.month(d).alias("month_number"),
        F.year(d).alias("calendar_year"),
        "region", "platform",
        seg.alias("segment"),
        _lookup(F.substring(seg, -1, 1), AGE_BANDS).alias("age_band"),
        _lookup(F.substring(seg, 1, 1), DEMOGRAPHICS).alias("demographic"),
        "customer_type", "transactions", "sales",
        ratio_half_up(F.col("sales"), F.col("transactions")).alias("avg_transaction"),
    )


def weeks(spark: SparkSession, root: str) -> DataFrame:
    """The clean weekly panel of ``root`` (lazy; see :func:`weekly_clean` to persist)."""
    return clean_weeks(_parsed(spark, root))


def weekly_clean(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean weekly table and the quarantine of unparsable dates; return the table."""
    parsed = _parsed(spark, root)
    bad = parsed.filter(F.col("__date").isNull()).drop("__date").withColumn(
        "reject_reason", F.lit("unparsable week_date"))
    write_and_read(spark, bad, output_path(spark, root, "weekly_quarantine"))
    return write_and_read(spark, clean_weeks(parsed), output_path(spark, root, "weekly_clean"))


def weekly_day_names(spark: SparkSession, root: str) -> DataFrame:
    """Weekday names on which the reported weeks start."""
    return weeks(spark, root).select(weekday_name("week_date").alias("day_name")).distinct()


def weekly_missing_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Week numbers 1..52 never present in any year."""
    seen = weeks(spark, root).select("week_number").distinct()
    allw = spark.range(1, 53).select(F.col("id").cast("int").alias("week_number"))
    return allw.join(seen, "week_number", "left_anti")


def weekly_yearly_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Total transactions per calendar year."""
    return weeks(spark, root).groupBy("calendar_year").agg(
        F.sum("transactions").cast("long").alias("transactions"))


def weekly_region_month_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per region and month number, years combined."""
    return weeks(spark, root).groupBy("region", "month_number").agg(
        F.sum("sales").cast("long").alias("sales"))


def weekly_platform_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and extract rows per platform."""
    return weeks(spark, root).groupBy("platform").agg(
        F.sum("transactions").cast("long").alias("transactions"),
        F.count("*").alias("row_count"))


def weekly_platform_share(spark: SparkSession, root: str) -> DataFrame:
    """Retail and Shopify shares of each month's sales."""
    per = weeks(spark, root).groupBy("calendar_year", "month_number").agg(
        F.sum(F.when(F.col("platform") == "Retail", F.col("sales")).otherwise(0)).alias("r"),
        F.sum(F.when(F.col("platform") == "Shopify", F.col("sales")).otherwise(0)).alias("s"),
        F.sum("sales").alias("t"))
    return per.select("calendar_year", "month_number",
                      pct_half_up(F.col("r"), F.col("t")).alias("retail_pct"),
                      pct_half_up(F.col("s"), F.col("t")).alias("shopify_pct"))


def weekly_demographic_share(spark: SparkSession, root: str) -> DataFrame:
    """Each demographic's share of its year's sales."""
    per = weeks(spark, root).groupBy("calendar_year", "demographic").agg(
        F.sum("sales").cast("long").alias("sales"))
    return share_of_total(per, "sales", within=["calendar_year"])


def weekly_retail_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of Retail-platform sales by age band and demographic."""
    per = (weeks(spark, root).filter(F.col("platform") == "Retail")
           .groupBy("age_band", "demographic").agg(F.sum("sales").cast("long").alias("sales")))
    return share_of_total(per, "sales")


def weekly_transaction_size(spark: SparkSession, root: str) -> DataFrame:
    """Average transaction value per year and platform, as a ratio of totals."""
    per = weeks(spark, root).groupBy("calendar_year", "platform").agg(
        F.sum("sales").alias("s"), F.sum("transactions").alias("t"))
    return per.select("calendar_year", "platform",
                      ratio_half_up(F.col("s"), F.col("t")).alias("avg_transaction"))


def weekly_impact_4w(spark: SparkSession, root: str, event: dt.date = EVENT_DATE) -> DataFrame:
    """Sales in the four weeks before and after the change date, and the change."""
    return before_after(weeks(spark, root), "week_date", "sales", event, 4)


def weekly_impact_12w(spark: SparkSession, root: str, event: dt.date = EVENT_DATE) -> DataFrame:
    """Sales in the twelve weeks before and after the change date, and the change."""
    return before_after(weeks(spark, root), "week_date", "sales", event, 12)


DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")


def weekly_impact_by_dimension(spark: SparkSession, root: str, event: dt.date = EVENT_DATE,
                               n_weeks: int = 12) -> DataFrame:
    """The before/after comparison for every value of each business dimension.

    One scan: each in-window row is expanded to one (dimension, value) row per
    dimension and a single aggregation groups them all.
    """
    w = weeks(spark, root)
    before, after = window_flags("week_date", event, n_weeks)
    pairs = w.filter(before | after).select(
        "week_date", "sales",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                            for d in DIMENSIONS])).alias("dv"))
    flat = pairs.select("week_date", "sales", "dv.dimension", "dv.value")
    return before_after(flat, "week_date", "sales", event, n_weeks, by=["dimension", "value"])


def weekly_impact_4w_by_dimension(spark: SparkSession, root: str,
                                  event: dt.date = EVENT_DATE) -> DataFrame:
    """The four-week before/after comparison for every value of each business dimension."""
    return weekly_impact_by_dimension(spark, root, event, n_weeks=4)


def weekly_year_over_year(spark: SparkSession, root: str, event: dt.date = EVENT_DATE,
                          n_weeks: int = 12) -> DataFrame:
    """Sales of the event window's week numbers in 2018, 2019 and 2020, with growth."""
    w = weeks(spark, root)
    before, after = window_flags("week_date", event, n_weeks)
    window_weeks = (w.filter((F.col("calendar_year") == event.year) & (before | after))
                    .select("week_number").distinct())
    years = [event.year - 2, event.year - 1, event.year]
    per = (w.join(window_weeks, "week_number", "left_semi")
           .groupBy("week_number").pivot("calendar_year", years).agg(F.sum("sales")))
    per = window_weeks.join(per, "week_number", "left")
    cols = {y: F.coalesce(F.col(str(y)), F.lit(0)).cast("long") for y in years}

    def growth(cur: F.Column, prev: F.Column) -> F.Column:
        return F.coalesce(pct_half_up(cur - prev, prev), F.lit(0.0))

    return per.select(
        "week_number",
        *[cols[y].alias(f"sales_{y}") for y in years],
        growth(cols[years[1]], cols[years[0]]).alias(f"growth_{years[1]}_pct"),
        growth(cols[years[2]], cols[years[1]]).alias(f"growth_{years[2]}_pct"))
