"""Write small made-up raw tables in the layout the jobs read."""

from __future__ import annotations

import os

from casebook.sources.tables import SCHEMAS


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
