"""Audience-interest analytics over a vendor's monthly interest panel.

``interest_metrics`` arrives as text months ('MM-YYYY') and text ids; rows
that lost their month or interest are quarantined by the ingest job and every
analysis reads the clean panel (month_start, interest_id, composition,
index_value, ranking, percentile_ranking). Exact repeats count once.
An interest is *complete* when it is present in every month of the panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.dates import month_year_start
from casebook.functions.rounding import pct_half_up, ratio_half_up, round_half_up
from casebook.operators.ranking import rank_within
from casebook.sources.storage import output_path, write_and_read
from casebook.sources.tables import SCHEMAS, read_table

MIN_MONTHS = 6
CUTOFF_SHARE = (9, 10)  # cumulative share must exceed 9/10


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "interest_metrics")


def interest_number(column: str) -> Column:
    """The interest id that a text spells, spaces around it ignored; null if it spells none."""
    text = F.trim(F.col(column))
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))


def parse_panel(raw: DataFrame) -> DataFrame:
    """Distinct raw rows typed, with a reject reason (null when usable)."""
    month = month_year_start("month_year")
    iid = interest_number("interest_id")
    reason = (F.when(F.col("month_year").isNull(), F.lit("missing month"))
              .when(month.isNull(), F.lit("unparsable month"))
              .when(F.col("interest_id").isNull(), F.lit("missing interest"))
              .when(iid.isNull(), F.lit("unparsable interest")))
    return raw.distinct().select(
        "*", month.alias("month_start"), iid.alias("interest_key"), reason.alias("reject_reason"))


def clean_panel(parsed: DataFrame) -> DataFrame:
    """Usable rows of a parsed panel in the clean panel's columns."""
    return parsed.filter(F.col("reject_reason").isNull()).select(
        "month_start", F.col("interest_key").alias("interest_id"), "composition",
        "index_value", "ranking", "percentile_ranking")


def panel(spark: SparkSession, root: str) -> DataFrame:
    """The clean monthly panel of ``root`` (lazy)."""
    return clean_panel(parse_panel(_raw(spark, root)))


def interest_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean panel and its quarantine; return the clean panel."""
    parsed = parse_panel(_raw(spark, root))
    write_and_read(spark, parsed.filter(F.col("reject_reason").isNotNull())
                   .drop("month_start", "interest_key"),
                   output_path(spark, root, "interest_quarantine"))
    return write_and_read(spark, clean_panel(parsed), output_path(spark, root, "interest_panel"))


# ---------------------------------------------------------------- audits

def interest_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per month, the missing month included."""
    return _raw(spark, root).groupBy(month_year_start("month_year").alias("month_start")).agg(
        F.count("*").alias("rows"))


def interest_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share for every column of the raw metrics, in one scan."""
    raw = _raw(spark, root)
    cols = [f.name for f in SCHEMAS["interest_metrics"].fields]
    agg = raw.agg(F.count("*").alias("__n"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.select("__n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols]))
        .alias("kv"))
    return long.select("kv.column_name", "kv.null_rows",
                       pct_half_up(F.col("kv.null_rows"), F.col("__n")).alias("null_pct"))


def record_counts(p: DataFrame) -> DataFrame:
    """Rows and distinct months per interest of a clean panel."""
    return p.groupBy("interest_id").agg(
        F.count("*").alias("rows"), F.count_distinct("month_start").alias("total_months"))


def interest_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct months present for each interest."""
    return record_counts(panel(spark, root))


def _coverage(p: DataFrame) -> DataFrame:
    """Per interest: rows, total_months and whether it covers every panel month."""
    months = p.agg(F.count_distinct("month_start")).scalar()
    return record_counts(p).withColumn("complete", F.col("total_months") == months)


def interest_complete(spark: SparkSession, root: str) -> DataFrame:
    """Interests present in every month of the panel."""
    return _coverage(panel(spark, root)).filter("complete").select("interest_id")


def cumulative_cutoff(p: DataFrame) -> DataFrame:
    """Cumulative share of interests by months present, most months first.

    Works on the (at most a few dozen) distinct month counts, so the ordered
    window is over a tiny aggregate.
    """
    per = record_counts(p).groupBy("total_months").agg(F.count("*").alias("interests"))
    w = Window.orderBy(F.col("total_months").desc())
    cum = F.sum("interests").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    allw = Window.partitionBy()
    out = per.withColumns({"__cum": cum, "__all": F.sum("interests").over(allw)})
    above = F.col("__cum") * CUTOFF_SHARE[1] > F.col("__all") * CUTOFF_SHARE[0]
    first_pass = F.max(F.when(above, F.col("total_months"))).over(allw)
    return out.select(
        "total_months", "interests",
        pct_half_up(F.col("__cum"), F.col("__all")).alias("cumulative_pct"),
        F.coalesce(F.col("total_months") == first_pass, F.lit(False)).alias("passes_90"))


def interest_cumulative_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of interests by months present, flagging the 90 percent cutoff."""
    return cumulative_cutoff(panel(spark, root))


def _cutoff(p: DataFrame) -> Column:
    return cumulative_cutoff(p).filter("passes_90").agg(F.max("total_months")).scalar()


def interest_rows_removed(spark: SparkSession, root: str) -> DataFrame:
    """Interests and rows that fall below the months cutoff."""
    p = panel(spark, root)
    cut = _cutoff(p)
    rc = record_counts(p)
    gone = F.col("total_months") < cut
    agg = rc.agg(F.count_if(gone).alias("removed_interests"),
                 F.coalesce(F.sum(F.when(gone, F.col("rows"))), F.lit(0)).cast("long")
                 .alias("removed_rows"))
    return agg.select(cut.cast("long").alias("cutoff"), "removed_interests", "removed_rows")


def interest_monthly_uniques(spark: SparkSession, root: str) -> DataFrame:
    """Distinct interests per month among those at or above the months cutoff."""
    p = panel(spark, root)
    cut = _cutoff(p)
    keep = record_counts(p).filter(cut.isNull() | (F.col("total_months") >= cut)).select("interest_id")
    return (p.join(keep, "interest_id", "left_semi").groupBy("month_start")
            .agg(F.count_distinct("interest_id").alias("interests")))


def interest_coverage_curve(spark: SparkSession, root: str) -> DataFrame:
    """Monthly composition and running share, for complete vs incomplete interests."""
    p = panel(spark, root)
    cov = _coverage(p).select("interest_id", F.when(F.col("complete"), "complete")
                              .otherwise("incomplete").alias("coverage"))
    per = (p.join(cov, "interest_id").groupBy("coverage", "month_start")
           .agg(F.sum(F.col("composition").cast("decimal(18,6)")).alias("__c")))
    w = Window.partitionBy("coverage").orderBy("month_start")
    cum = F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("__c").over(Window.partitionBy("coverage"))
    out = per.withColumns({"__cum": cum, "__tot": total})
    return out.select(
        "coverage", "month_start", F.col("__c").cast("double").alias("composition"),
        F.col("__cum").cast("double").alias("cum_composition"),
        ratio_half_up(F.col("__cum"), F.col("__tot"), 2, times=100, scale_in=6).alias("cum_pct"))


# ---------------------------------------------------------------- rankings

def _established(p: DataFrame) -> DataFrame:
    """Panel rows of interests present in at least MIN_MONTHS distinct months."""
    keep = record_counts(p).filter(F.col("total_months") >= MIN_MONTHS).select("interest_id")
    return p.join(keep, "interest_id", "left_semi")


def interest_composition_extremes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top and bottom interests by their maximum composition, with its month."""
    p = _established(panel(spark, root))
    epoch = F.lit(dt.date(1970, 1, 1))
    per = p.groupBy("interest_id").agg(
        F.max("composition").alias("max_composition"),
        F.max_by("month_start", F.struct(F.col("composition"),
                                         -F.datediff("month_start", epoch))).alias("month_start"))
    top = rank_within(per, [F.col("max_composition").desc()], n, rank_col="__t")
    bottom = rank_within(per, [F.col("max_composition").asc_nulls_last()], n, rank_col="__b")
    both = (top.select("interest_id", "month_start", "max_composition", F.lit(1).alias("__t"))
            .join(bottom.select("interest_id", "month_start", "max_composition",
                                F.lit(1).alias("__b")),
                  ["interest_id", "month_start", "max_composition"], "full"))
    side = (F.when(F.col("__t").isNotNull() & F.col("__b").isNotNull(), "both")
            .when(F.col("__t").isNotNull(), "top").otherwise("bottom"))
    return both.select("interest_id", "month_start", "max_composition", side.alias("side"))


def interest_lowest_ranking(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The five interests with the lowest mean ranking (ties kept), among established ones."""
    p = _established(panel(spark, root))
    per = p.groupBy("interest_id").agg(F.sum("ranking").alias("__s"), F.count("ranking").alias("__n"))
    avg = per.select("interest_id", ratio_half_up(F.col("__s"), F.col("__n")).alias("avg_ranking"))
    return rank_within(avg, [F.col("avg_ranking").asc_nulls_last()], n).select("interest_id", "avg_ranking")


def interest_lowest_composition(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The interests ranked in the bottom ``n`` by mean monthly composition (ties kept),
    among interests present in at least six months."""
    p = _established(panel(spark, root))
    per = p.groupBy("interest_id").agg(
        F.sum(F.col("composition").cast("decimal(18,6)")).alias("__s"), F.count("composition").alias("__n"))
    avg = per.select("interest_id",
                     ratio_half_up(F.col("__s"), F.col("__n"), 2, scale_in=6).alias("avg_composition"))
    return rank_within(avg, [F.col("avg_composition").asc_nulls_last()], n).select("interest_id", "avg_composition")


def _volatility(p: DataFrame) -> DataFrame:
    per = p.groupBy("interest_id").agg(F.stddev_samp("percentile_ranking").alias("__sd"))
    return per.filter(F.col("__sd").isNotNull()).select(
        "interest_id", round_half_up(F.col("__sd"), 2).alias("stddev_pct"))


def most_volatile(p: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` established interests whose percentile ranking deviates most."""
    vol = _volatility(_established(p))
    return rank_within(vol, [F.col("stddev_pct").desc()], n).select("interest_id", "stddev_pct")


def interest_most_volatile(spark: SparkSession, root: str) -> DataFrame:
    """The five interests whose percentile ranking varies most."""
    return most_volatile(panel(spark, root))


def interest_volatile_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Months of the lowest and highest percentile ranking of the most volatile interests."""
    p = panel(spark, root)
    top = most_volatile(p)
    rows = p.join(top, "interest_id")
    bounds = rows.groupBy("interest_id").agg(F.min("percentile_ranking").alias("__lo"),
                                             F.max("percentile_ranking").alias("__hi"))
    rows = rows.join(bounds, "interest_id")
    tagged = rows.select("interest_id", "month_start", "percentile_ranking", "stddev_pct",
                         F.explode(F.array(
                             F.when(F.col("percentile_ranking") == F.col("__lo"), F.lit("min")),
                             F.when(F.col("percentile_ranking") == F.col("__hi"), F.lit("max"))))
                         .alias("extreme"))
    return (tagged.filter(F.col("extreme").isNotNull())
            .select("interest_id", "extreme", "month_start", "percentile_ranking", "stddev_pct")
            .dropDuplicates(["interest_id", "extreme", "month_start"]))


# ---------------------------------------------------------------- index composition

def _avg_composition(p: DataFrame) -> DataFrame:
    ok = F.col("index_value").isNotNull() & (F.col("index_value") != 0)
    return p.filter(ok).withColumn(
        "avg_composition",
        ratio_half_up(F.col("composition"), F.col("index_value"), 2, scale_in=6))


def index_top(p: DataFrame, n: int = 10) -> DataFrame:
    """Per month, the interests ranked in the top ``n`` by average composition."""
    top = rank_within(_avg_composition(p), [F.col("avg_composition").desc()], n,
                      by=["month_start"], rank_col="month_rank")
    return top.select("month_start", "interest_id", "avg_composition",
                      F.col("month_rank").cast("int").alias("month_rank"))


def interest_index_top(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the ten interests with the highest average composition, ties kept."""
    return index_top(panel(spark, root))


def interest_index_frequent(spark: SparkSession, root: str) -> DataFrame:
    """Interests appearing in the most monthly top-ten lists."""
    from casebook.operators.ranking import rows_at_extreme
    top = index_top(panel(spark, root))
    per = top.groupBy("interest_id").agg(F.count_distinct("month_start").alias("appearances"))
    return rows_at_extreme(per, "appearances")


def interest_index_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each month's top-ten average compositions."""
    top = index_top(panel(spark, root))
    per = top.groupBy("month_start").agg(F.sum("avg_composition").alias("__s"),
                                         F.count("*").alias("__n"))
    return per.select("month_start",
                      ratio_half_up(F.col("__s"), F.col("__n"), 2, scale_in=2)
                      .alias("mean_avg_composition"))


def interest_index_rolling(spark: SparkSession, root: str,
                           first_month: dt.date = dt.date(2018, 9, 1)) -> DataFrame:
    """Monthly leader, its 3-month moving average and the two previous leaders."""
    scored = _avg_composition(panel(spark, root))
    per = scored.groupBy("month_start").agg(
        F.max("avg_composition").alias("max_avg"),
        F.max_by("interest_id", F.struct(F.col("avg_composition"), -F.col("interest_id")))
        .alias("leader"))
    w = Window.orderBy("month_start")
    s = F.sum(F.col("max_avg").cast("decimal(18,2)")).over(w.rowsBetween(-2, 0))
    c = F.count("max_avg").over(w.rowsBetween(-2, 0))
    out = per.select(
        "month_start", "leader", "max_avg",
        ratio_half_up(s, c, 2, scale_in=2).alias("moving_avg_3m"),
        F.lag("leader", 1).over(w).alias("prev1_leader"),
        F.lag("max_avg", 1).over(w).alias("prev1_max"),
        F.lag("leader", 2).over(w).alias("prev2_leader"),
        F.lag("max_avg", 2).over(w).alias("prev2_max"))
    return out.filter(F.col("month_start") >= F.lit(first_month))


# ---------------------------------------------------------------- dictionary

def interest_map_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Every interest of the metrics or the dictionary, with what each says of it.

    ``metric_rows`` counts distinct monthly rows and ``rows_before_created``
    those whose month began before the interest was created. Interests that
    only one side knows have a false ``in_metrics`` or ``in_dictionary``.
    """
    months = panel(spark, root).groupBy("interest_id", "month_start").agg(F.count("*").alias("n"))
    known = read_table(spark, root, "interest_map").select(
        F.col("id").alias("interest_id"), "interest_name", "created_at", F.lit(True).alias("in_dictionary"))
    early = F.col("month_start").cast("timestamp_ntz") < F.col("created_at")
    return months.join(known, "interest_id", "full").groupBy("interest_id", "interest_name").agg(
        (F.count("n") > 0).alias("in_metrics"), F.coalesce(F.max("in_dictionary"), F.lit(False)).alias("in_dictionary"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("metric_rows"),
        F.coalesce(F.sum(F.when(early, F.col("n"))), F.lit(0)).alias("rows_before_created"))


def interest_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean monthly metrics with their interest's dictionary entry and return them.

    Metrics of interests that the dictionary lacks are left out.
    """
    entries = read_table(spark, root, "interest_map").withColumnRenamed("id", "interest_id")
    rows = panel(spark, root).join(entries, "interest_id").select(
        "month_start", "interest_id", "composition", "index_value", "ranking", "percentile_ranking",
        "interest_name", "interest_summary", "created_at", "last_modified")
    return write_and_read(spark, rows, output_path(spark, root, "interest_enriched"))
