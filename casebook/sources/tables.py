"""Declared schemas of the raw operational tables and their readers.

Jobs read with these schemas rather than trusting whatever a file carries,
so a column that drifts in type fails at the scan instead of deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_DATE, _TS, _B = T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # clickstream
    "site_events": _schema(
        ("visit_id", _S), ("cookie_id", _S), ("page_id", _I), ("event_type", _I),
        ("sequence_number", _I), ("event_time", _TS)),
    "page_hierarchy": _schema(
        ("page_id", _I), ("page_name", _S), ("product_category", _S), ("product_id", _I)),
    "campaigns": _schema(
        ("campaign_id", _I), ("products", _S), ("campaign_name", _S),
        ("start_date", _TS), ("end_date", _TS)),
    "users": _schema(("user_id", _L), ("cookie_id", _S), ("start_date", _TS)),
    # banking
    "customer_transactions": _schema(
        ("customer_id", _L), ("txn_date", _DATE), ("txn_type", _S), ("txn_amount", _I)),
    "customer_nodes": _schema(
        ("customer_id", _L), ("region_id", _I), ("node_id", _I),
        ("start_date", _DATE), ("end_date", _DATE)),
    # subscriptions
    "subscriptions": _schema(("customer_id", _L), ("plan_id", _I), ("start_date", _DATE)),
    # weekly sales panel
    "weekly_sales": _schema(
        ("week_date", _S), ("region", _S), ("platform", _S), ("segment", _S),
        ("customer_type", _S), ("transactions", _L), ("sales", _L)),
    # retail baskets
    "basket_lines": _schema(
        ("prod_id", _S), ("qty", _I), ("price", _I), ("discount", _I), ("member", _B),
        ("txn_id", _S), ("start_txn_time", _TS)),
    "product_details": _schema(
        ("product_id", _S), ("product_name", _S), ("category_id", _I), ("segment_id", _I),
        ("style_id", _I), ("category_name", _S), ("segment_name", _S), ("style_name", _S),
        ("price", _I)),
    # audience interests
    "interest_metrics": _schema(
        ("_month", _S), ("_year", _S), ("month_year", _S), ("interest_id", _S),
        ("composition", _D), ("index_value", _D), ("ranking", _I),
        ("percentile_ranking", _D)),
    "interest_map": _schema(
        ("id", _L), ("interest_name", _S), ("interest_summary", _S), ("created_at", _TS), ("last_modified", _TS)),
    # pizza delivery
    "pizza_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("pizza_id", _I), ("exclusions", _S),
        ("extras", _S), ("order_time", _TS)),
    "runner_orders": _schema(
        ("order_id", _L), ("runner_id", _I), ("pickup_time", _S), ("distance", _S),
        ("duration", _S), ("cancellation", _S)),
    "runners": _schema(("runner_id", _L), ("registration_date", _DATE)),
    "pizza_menu": _schema(("item_type", _S), ("item_id", _L), ("item_name", _S), ("toppings", _S)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a dataset folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a directory on its (Hadoop-compatible) filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Open one raw table as an append-only file stream with its declared schema.

    A table stored as a folder of files is streamed as that folder, so files
    added later are picked up by later triggers; a table stored as a single
    file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
