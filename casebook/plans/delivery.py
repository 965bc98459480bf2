"""Pizza delivery analytics: cleaning hand-typed order data, runner performance,
revenue, and ingredient usage.

``pizza_orders`` has one row per pizza (identical rows are separate pizzas);
topping modifiers are comma-separated id lists where ``''``, ``'null'`` and null
all mean none. ``runner_orders`` has one row per order handed to a runner,
with measurements typed by hand ('12.5km', '25 mins', ...). An order is
delivered when its cleaned cancellation is null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.dates import weekday_name, weekday_sunday0
from casebook.functions.rounding import pct_half_up, ratio_half_up
from casebook.functions.text import blank_to_null, id_list_pieces, pieces_are_ints, pieces_to_ints
from casebook.operators.ranking import rows_at_extreme
from casebook.sources.storage import output_path, write_and_read
from casebook.sources.tables import read_table

MONEY = "decimal(18,2)"
DISTANCE_RE = r"^([0-9]+(\.[0-9]+)?)\s*(km)?$"
DURATION_RE = r"^([0-9]+)\s*(mins?|minutes?|minute\(s\))?$"
PICKUP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Standard recipes: pizza id -> topping ids.
RECIPES = {1: [1, 2, 3, 4, 5, 6, 8, 10], 2: [4, 6, 7, 9, 11, 12]}
# Prices per pizza: 12 for pizza 1, 10 for any other.
PIZZA_PRICE_1, PIZZA_PRICE_OTHER = 12, 10
RUNNER_RATE_PER_KM = "0.30"


# ---------------------------------------------------------------- order lines

def parse_lines(raw: DataFrame) -> DataFrame:
    """Raw order lines with parsed modifier lists and a reject reason (null when valid)."""
    exc = id_list_pieces("exclusions")
    ext = id_list_pieces("extras")
    ok = pieces_are_ints(exc) & pieces_are_ints(ext)
    return raw.select(
        "*",
        pieces_to_ints(exc).alias("exclusion_ids"),
        pieces_to_ints(ext).alias("extra_ids"),
        F.when(~ok, F.lit("unparsable topping list")).alias("reject_reason"))


def number_lines(parsed: DataFrame) -> DataFrame:
    """Clean lines with ``line_no`` numbering each order's lines 1..n.

    Lines are numbered in order of (pizza_id, exclusions text, extras text,
    customer_id, order_time), nulls first; identical lines get consecutive
    numbers, so duplicates stay separate pizzas. Identical lines are first
    counted together, so the ordered window runs over an order's distinct
    line variants and the numbers are expanded afterwards.
    """
    keys = ["order_id", "pizza_id", "exclusions", "extras", "customer_id", "order_time"]
    variants = parsed.groupBy(*keys).agg(
        F.count("*").alias("__n"), F.first("exclusion_ids").alias("exclusion_ids"),
        F.first("extra_ids").alias("extra_ids"))
    w = Window.partitionBy("order_id").orderBy(
        F.col("pizza_id").asc_nulls_first(), F.col("exclusions").asc_nulls_first(),
        F.col("extras").asc_nulls_first(), F.col("customer_id").asc_nulls_first(),
        F.col("order_time").asc_nulls_first())
    before = F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = variants.withColumn("__start", before)
    numbered = starts.withColumn("line_no", F.explode(F.sequence(
        (F.col("__start") + 1).cast("int"), (F.col("__start") + F.col("__n")).cast("int"))))
    return numbered.select(
        "order_id", F.col("line_no").cast("int").alias("line_no"), "customer_id",
        "pizza_id", "exclusion_ids", "extra_ids", "order_time")


def _parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(read_table(spark, root, "pizza_orders"))


def valid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid order lines of ``root`` without line numbers (no sort needed)."""
    return _parsed_lines(spark, root).filter(F.col("reject_reason").isNull()).select(
        "order_id", "customer_id", "pizza_id", "exclusion_ids", "extra_ids", "order_time")


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean, numbered order lines of ``root`` (lazy)."""
    return number_lines(_parsed_lines(spark, root).filter(F.col("reject_reason").isNull()))


def delivery_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean line table and its quarantine; return the clean table."""
    parsed = _parsed_lines(spark, root)
    write_and_read(spark, parsed.filter(F.col("reject_reason").isNotNull())
                   .drop("exclusion_ids", "extra_ids"),
                   output_path(spark, root, "line_quarantine"))
    clean = number_lines(parsed.filter(F.col("reject_reason").isNull()))
    return write_and_read(spark, clean, output_path(spark, root, "lines_clean"))


# ---------------------------------------------------------------- runs

def parse_runs(raw: DataFrame) -> DataFrame:
    """Distinct raw runs, typed, with a reject reason (null when usable)."""
    pickup_txt = blank_to_null("pickup_time")
    dist_txt = F.lower(blank_to_null("distance"))
    dur_txt = F.lower(blank_to_null("duration"))
    # a cast to a timestamp without zone never passes through the session's zone
    pickup = F.when(pickup_txt.rlike(PICKUP_RE), pickup_txt.try_cast("timestamp_ntz"))
    distance = F.regexp_extract(dist_txt, DISTANCE_RE, 1).try_cast(MONEY)
    duration = F.regexp_extract(dur_txt, DURATION_RE, 1).try_cast("int")
    dist_ok = dist_txt.isNull() | distance.isNotNull()
    dur_ok = dur_txt.isNull() | duration.isNotNull()
    # one shuffle by order: its distinct versions (exact repeats collapse)
    others = [c for c in raw.columns if c != "order_id"]
    versions = raw.groupBy("order_id").agg(F.collect_set(F.struct(*others)).alias("__v"))
    distinct = versions.select(
        "order_id", F.size("__v").alias("__versions"), F.explode("__v").alias("__r")
    ).select("order_id", "__versions", *[F.col(f"__r.{c}").alias(c) for c in others])
    typed = distinct.select(
        "order_id", "runner_id",
        pickup.alias("pickup_time"),
        distance.alias("distance_km"),
        duration.alias("duration_min"),
        blank_to_null("cancellation").alias("cancellation"),
        "__versions",
        F.when(pickup_txt.isNotNull() & pickup.isNull(), F.lit("unparsable pickup_time"))
        .when(~dist_ok, F.lit("unparsable distance"))
        .when(~dur_ok, F.lit("unparsable duration")).alias("__bad"),
        "distance", "duration", F.col("pickup_time").alias("raw_pickup_time"),
        F.col("cancellation").alias("raw_cancellation"))
    reason = (F.when(F.col("__versions") > 1, F.lit("conflicting rows for order"))
              .otherwise(F.col("__bad")))
    return typed.withColumn("reject_reason", reason).withColumn(
        "delivered", F.col("cancellation").isNull())


def _run_columns() -> list[str]:
    return ["order_id", "runner_id", "pickup_time", "distance_km", "duration_min",
            "cancellation", "delivered"]


def clean_runs(spark: SparkSession, root: str) -> DataFrame:
    """Clean runs of ``root`` (lazy): one row per usable order."""
    return (parse_runs(read_table(spark, root, "runner_orders"))
            .filter(F.col("reject_reason").isNull()).select(*_run_columns()))


def delivery_clean_runs(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean run table and its quarantine; return the clean table."""
    parsed = parse_runs(read_table(spark, root, "runner_orders"))
    write_and_read(spark, parsed.filter(F.col("reject_reason").isNotNull()).select(
        "order_id", "runner_id", F.col("raw_pickup_time").alias("pickup_time"), "distance",
        "duration", F.col("raw_cancellation").alias("cancellation"), "reject_reason"),
        output_path(spark, root, "run_quarantine"))
    clean = parsed.filter(F.col("reject_reason").isNull()).select(*_run_columns())
    return write_and_read(spark, clean, output_path(spark, root, "runs_clean"))


def _delivered_runs(spark: SparkSession, root: str) -> DataFrame:
    return clean_runs(spark, root).filter(F.col("delivered"))


def delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines of orders whose clean run is delivered."""
    runs = _delivered_runs(spark, root).select("order_id", "runner_id")
    return valid_lines(spark, root).join(runs, "order_id", "inner")


def _order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per order with clean lines: pizzas, smallest customer, earliest order time."""
    return valid_lines(spark, root).groupBy("order_id").agg(
        F.count("*").alias("pizzas"), F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"))


# ---------------------------------------------------------------- volumes

def delivery_volume(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas ordered, distinct orders and distinct customers (cancelled included)."""
    return read_table(spark, root, "pizza_orders").agg(
        F.count("*").alias("pizzas"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))


def delivery_runner_completed(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders per runner among its clean runs."""
    return clean_runs(spark, root).groupBy("runner_id").agg(
        F.count_if(F.col("delivered")).alias("delivered_orders"))


def delivery_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Delivered pizzas per pizza type."""
    return delivered_lines(spark, root).groupBy("pizza_id").agg(F.count("*").alias("pizzas"))


def delivery_customer_mix(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas of each type per customer, every ordered row counting."""
    return read_table(spark, root, "pizza_orders").groupBy("customer_id", "pizza_id").agg(
        F.count("*").alias("pizzas"))


def delivery_largest_order(spark: SparkSession, root: str) -> DataFrame:
    """The delivered order or orders with the most pizzas."""
    per = delivered_lines(spark, root).groupBy("order_id").agg(F.count("*").alias("pizzas"))
    return rows_at_extreme(per, "pizzas")


def _changed() -> Column:
    return (F.size("exclusion_ids") > 0) | (F.size("extra_ids") > 0)


def delivery_changed_items(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, delivered pizzas with and without modifiers."""
    return delivered_lines(spark, root).groupBy("customer_id").agg(
        F.count_if(_changed()).alias("changed"), F.count_if(~_changed()).alias("unchanged"))


def delivery_both_modifiers(spark: SparkSession, root: str) -> DataFrame:
    """Delivered pizzas carrying both exclusions and extras."""
    both = (F.size("exclusion_ids") > 0) & (F.size("extra_ids") > 0)
    return delivered_lines(spark, root).agg(F.count_if(both).alias("pizzas"))


def delivery_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas ordered per hour of the day."""
    return read_table(spark, root, "pizza_orders").groupBy(
        F.hour("order_time").cast("int").alias("order_hour")).agg(F.count("*").alias("pizzas"))


def delivery_weekday_volume(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas ordered per day of the week (Sunday = 0)."""
    return read_table(spark, root, "pizza_orders").groupBy(
        weekday_sunday0("order_time").alias("weekday_no"),
        weekday_name("order_time").alias("weekday_name")).agg(F.count("*").alias("pizzas"))


# ---------------------------------------------------------------- timing

def _wait_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("pickup_time"))


def _waits(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders with a pickup time: runner, pizzas and wait in microseconds."""
    runs = _delivered_runs(spark, root).filter(F.col("pickup_time").isNotNull())
    return runs.join(_order_facts(spark, root), "order_id").withColumn("wait_us", _wait_micros())


def _avg_wait(df: DataFrame, by: str) -> DataFrame:
    per = df.groupBy(by).agg(F.count("*").alias("orders"), F.sum("wait_us").alias("__s"))
    return per.select(by, "orders",
                      ratio_half_up(F.col("__s"), F.col("orders") * 60_000_000).alias("avg_wait_min"))


def delivery_pickup_wait(spark: SparkSession, root: str) -> DataFrame:
    """Mean elapsed minutes from order to pickup per runner (each order once)."""
    return _avg_wait(_waits(spark, root), "runner_id")


def delivery_prep_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Mean order-to-pickup minutes by number of pizzas in the order."""
    return _avg_wait(_waits(spark, root), "pizzas")


def delivery_pickup_spread(spark: SparkSession, root: str) -> DataFrame:
    """Longest and shortest order-to-pickup wait of delivered orders, and the spread, in minutes."""
    w = _waits(spark, root).agg(F.max("wait_us").alias("__hi"), F.min("wait_us").alias("__lo"))
    minute = F.lit(60_000_000)
    return w.select(ratio_half_up(F.col("__hi"), minute).alias("max_wait_min"),
                    ratio_half_up(F.col("__lo"), minute).alias("min_wait_min"),
                    ratio_half_up(F.col("__hi") - F.col("__lo"), minute).alias("spread_min"))


def delivery_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery distance per customer, each order once."""
    runs = _delivered_runs(spark, root).filter(F.col("distance_km").isNotNull())
    per = runs.join(_order_facts(spark, root), "order_id").groupBy("customer_id").agg(
        F.count("*").alias("__n"), F.sum("distance_km").alias("__s"))
    return per.select("customer_id",
                      ratio_half_up(F.col("__s"), F.col("__n"), 2, scale_in=2).alias("avg_distance_km"))


def delivery_duration_spread(spark: SparkSession, root: str) -> DataFrame:
    """Longest, shortest and spread of delivered run durations."""
    runs = _delivered_runs(spark, root).filter(F.col("duration_min").isNotNull())
    agg = runs.agg(F.max("duration_min").alias("max_duration_min"),
                   F.min("duration_min").alias("min_duration_min"))
    return agg.withColumn("spread_min", F.col("max_duration_min") - F.col("min_duration_min"))


def delivery_speed(spark: SparkSession, root: str) -> DataFrame:
    """Speed of each delivered order with distance and positive duration."""
    runs = _delivered_runs(spark, root).filter(
        F.col("distance_km").isNotNull() & (F.col("duration_min") > 0))
    joined = runs.join(_order_facts(spark, root), "order_id")
    return joined.select(
        "runner_id", "order_id", "pizzas",
        ratio_half_up(F.col("distance_km") * 60, F.col("duration_min"), 2, scale_in=2)
        .alias("speed_kmh"))


def delivery_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Assigned and delivered runs per runner, with the delivered share."""
    per = clean_runs(spark, root).groupBy("runner_id").agg(
        F.count("*").alias("assigned"), F.count_if(F.col("delivered")).alias("delivered"))
    # round(delivered / assigned, 2) * 100 is the whole-number percentage
    return per.withColumn("success_pct", pct_half_up(F.col("delivered"), F.col("assigned"), 0))


def _ratings(runs: DataFrame) -> DataFrame:
    """Attach speed_kmh and rating to runs with distance and duration.

    hours = duration / 60 rounded half up to 2 places, kept as whole
    hundredths so speed and the rating bands are exact integer comparisons.
    """
    hours_c = F.floor((F.col("duration_min").cast("long") * 200 + 60) / 120)
    dist_c = (F.col("distance_km") * 100).cast("long")
    speed = ratio_half_up(dist_c, hours_c, 2)
    defined = dist_c.isNotNull() & hours_c.isNotNull() & (hours_c != 0)
    band = F.when(defined, F.when(dist_c < hours_c * 15, 1).when(dist_c < hours_c * 22, 2)
                  .when(dist_c < hours_c * 29, 3).when(dist_c < hours_c * 42, 4).otherwise(5))
    return runs.withColumns({"speed_kmh": speed, "rating": band.cast("int")})


def delivery_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Speed and speed-band rating of every delivered run with distance and duration."""
    runs = _delivered_runs(spark, root).filter(
        F.col("distance_km").isNotNull() & F.col("duration_min").isNotNull())
    return _ratings(runs).select("order_id", "runner_id", "speed_kmh", "rating")


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered order with lines: times, wait, duration, speed, rating, pizzas."""
    runs = _ratings(_delivered_runs(spark, root))
    joined = runs.join(_order_facts(spark, root), "order_id")
    return joined.select(
        "order_id", "customer_id", "runner_id", "order_time", "pickup_time",
        ratio_half_up(_wait_micros(), F.lit(60_000_000)).alias("wait_min"),
        "duration_min", "distance_km", "speed_kmh", "rating", "pizzas")


def delivery_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write the delivered-order summary table and return it."""
    return write_and_read(spark, order_summary(spark, root),
                          output_path(spark, root, "order_summary"))


# ---------------------------------------------------------------- revenue

def _price() -> Column:
    return F.when(F.col("pizza_id") == 1, PIZZA_PRICE_1).otherwise(PIZZA_PRICE_OTHER)


def delivery_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Pizza revenue per runner, plus the per-line and per-topping extra charges."""
    per = delivered_lines(spark, root).groupBy("runner_id").agg(
        F.sum(_price()).cast("long").alias("pizza_revenue"),
        F.count_if(F.size("extra_ids") > 0).alias("__lines"),
        F.sum(F.size("extra_ids")).cast("long").alias("__toppings"))
    return per.select("runner_id", "pizza_revenue",
                      (F.col("pizza_revenue") + F.col("__lines")).alias("extra_per_line"),
                      (F.col("pizza_revenue") + F.col("__toppings")).alias("extra_per_topping"))


def delivery_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per runner net of a per-kilometre runner cost, charged once per order."""
    lines = valid_lines(spark, root).groupBy("order_id").agg(F.sum(_price()).alias("rev"))
    orders = _delivered_runs(spark, root).join(lines, "order_id")
    cost = F.coalesce(F.col("distance_km"), F.lit(0)) * F.lit(RUNNER_RATE_PER_KM).cast("decimal(4,2)")
    per = orders.groupBy("runner_id").agg(
        F.sum("rev").cast(MONEY).alias("pizza_revenue"), F.sum(cost).alias("__cost"))
    return per.select("runner_id", "pizza_revenue",
                      F.col("__cost").cast(MONEY).alias("runner_cost"),
                      (F.col("pizza_revenue") - F.col("__cost").cast(MONEY)).cast(MONEY)
                      .alias("net_revenue"))


def delivery_weekly_signups(spark: SparkSession, root: str,
                            anchor: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Runners by the 7-day week (counted from ``anchor``) in which they registered."""
    signed = read_table(spark, root, "runners").filter(F.col("registration_date").isNotNull())
    week = F.date_add(F.lit(anchor), (F.floor(F.datediff("registration_date", F.lit(anchor)) / 7) * 7).cast("int"))
    return signed.groupBy(week.alias("week_start")).agg(F.count_distinct("runner_id").alias("runners"))


# ---------------------------------------------------------------- recipes

def _recipe_of(pizza: Column) -> Column:
    """Topping ids of a pizza's standard recipe (empty for unknown pizzas)."""
    expr = F.array().cast("array<int>")
    for pid, tops in RECIPES.items():
        expr = F.when(pizza == pid, F.array(*[F.lit(t) for t in tops])).otherwise(expr)
    return expr


def recipe_toppings(menu: DataFrame) -> DataFrame:
    """One row per pizza and topping, from the recipe texts of a menu.

    Blank and unreadable pieces are skipped and repeats count once. A topping
    that the menu does not list has a null name.
    """
    names = menu.filter("item_type = 'topping'").select(
        F.col("item_id").alias("topping_id"), F.col("item_name").alias("topping_name"))
    ids = F.explode(F.transform(id_list_pieces("toppings"), lambda p: p.try_cast("bigint")))
    recipes = menu.filter("item_type = 'pizza'").select(
        F.col("item_id").alias("pizza_id"), F.col("item_name").alias("pizza_name"), ids.alias("topping_id"))
    return recipes.filter(F.col("topping_id").isNotNull()).distinct().join(names, "topping_id", "left").select(
        "pizza_id", "pizza_name", "topping_id", "topping_name")


def recipe_normalize(spark: SparkSession, root: str) -> DataFrame:
    """The menu's recipe texts as one row per pizza and topping."""
    return recipe_toppings(read_table(spark, root, "pizza_menu"))


def recipe_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """The names of each pizza's known toppings, in binary order."""
    named = recipe_toppings(read_table(spark, root, "pizza_menu")).filter(F.col("topping_name").isNotNull())
    return named.groupBy("pizza_id", "pizza_name").agg(F.sort_array(F.collect_list("topping_name")).alias("ingredients"))


def recipe_modifier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Times each topping is excluded and added over all clean lines."""
    lines = valid_lines(spark, root)
    tagged = lines.select(F.explode(F.concat(
        F.transform("exclusion_ids", lambda t: F.struct(t.alias("t"), F.lit(1).alias("e"))),
        F.transform("extra_ids", lambda t: F.struct(t.alias("t"), F.lit(0).alias("e"))),
    )).alias("m"))
    return tagged.groupBy(F.col("m.t").alias("topping_id")).agg(
        F.count_if(F.col("m.e") == 1).alias("times_excluded"),
        F.count_if(F.col("m.e") == 0).alias("times_added"))


def recipe_item_label(spark: SparkSession, root: str) -> DataFrame:
    """Readable label per line: 'Pizza 1 - Exclude 2, 6 - Extra 1, 5'."""
    def part(title: str, ids: str) -> Column:
        d = F.array_sort(F.array_distinct(ids))
        return F.when(F.size(d) > 0, F.concat(
            F.lit(f" - {title} "), F.array_join(F.transform(d, lambda x: x.cast("string")), ", ")))
    label = F.concat_ws("", F.concat(F.lit("Pizza "), F.col("pizza_id").cast("string")),
                        part("Exclude", "exclusion_ids"), part("Extra", "extra_ids"))
    return clean_lines(spark, root).select("order_id", "line_no", "customer_id", label.alias("label"))


def _bag_counts() -> Column:
    """Per line: array of (topping_id, quantity) after exclusions and extras.

    bag = (recipe minus exclusions, each once) + every extra occurrence; counts
    are taken inside the array, so no shuffle is needed per line.
    """
    base = F.array_except(_recipe_of(F.col("pizza_id")), F.col("exclusion_ids"))
    bag = F.concat(base, F.col("extra_ids"))
    return F.transform(F.array_distinct(bag), lambda t: F.struct(
        t.alias("topping_id"), F.size(F.filter(bag, lambda x: x == t)).alias("quantity")))


def recipe_item_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """Toppings and quantities of every clean line after its modifiers."""
    lines = clean_lines(spark, root)
    rows = lines.select("order_id", "line_no", F.explode(_bag_counts()).alias("b"))
    return rows.select("order_id", "line_no", F.col("b.topping_id").alias("topping_id"),
                       F.col("b.quantity").cast("int").alias("quantity"))


def recipe_ingredient_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per topping: quantity used on delivered lines, and lines containing it (all lines).

    Equal pizzas are counted first, so each variant's ingredients are worked out once.
    """
    runs = clean_runs(spark, root).select("order_id", "delivered")
    lines = valid_lines(spark, root).join(runs, "order_id", "left")
    variants = lines.groupBy(F.coalesce("delivered", F.lit(False)).alias("delivered"),
                             "pizza_id", "exclusion_ids", "extra_ids").agg(F.count("*").alias("lines"))
    rows = variants.select("delivered", "lines", F.explode(_bag_counts()).alias("b"))
    return rows.groupBy(F.col("b.topping_id").alias("topping_id")).agg(
        F.coalesce(F.sum(F.when(F.col("delivered"), F.col("b.quantity") * F.col("lines"))), F.lit(0))
        .cast("long").alias("delivered_quantity"),
        F.sum("lines").alias("lines_containing"))
