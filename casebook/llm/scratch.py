"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from casebook.sources.storage import shared_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(df: DataFrame, name: str) -> str:
    """A new location for an intermediate table or folder of this run."""
    return f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of queries run inside as soon as each ends, not when memory runs low."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps see fixed rows and don't compute them again.

    The table lies in the shared folder, so a lost executor costs no rows.
    """
    return written(df, scratch_path(df, name))


@contextmanager
def passing_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``saved`` for tables that nothing reads after the block; they are removed at its end."""
    made: list[tuple[SparkSession, str]] = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(df, name)
        made.append((df.sparkSession, path))
        return written(df, path)

    try:
        yield keep
    finally:
        for spark, path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
