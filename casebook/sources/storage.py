"""Where jobs write their tables, and how they write them safely.

Output goes to the shared folder the cluster names in ``spark.checkpoint.dir``
(the same folder Spark uses to cut lineage), so every executor and a restarted
driver see it. A write adds a complete new version of the table in a folder
of its own, and readers take the newest version that was completed. A job that
dies on the way leaves the previous table as it was, and a rerun produces the
same table with no row twice. Earlier versions stay until the owner of the
shared folder removes them.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (session conf, then the context's
    checkpoint dir). A local-mode session without one gets a fresh private
    folder as its checkpoint dir, since there the local disk is the whole
    cluster; any other master must name the folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="casebook-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def dataset_tag(source_root: str) -> str:
    """A short stable tag naming the input dataset, used in output paths."""
    base = os.path.basename(source_root.rstrip("/")) or "data"
    digest = hashlib.sha1(source_root.encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, source_root: str, table: str) -> str:
    """Deterministic location of a derived table for one input dataset."""
    return f"{shared_dir(spark)}/tables/{dataset_tag(source_root)}/{table}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``, if there is one."""
    jvm = spark.sparkContext._jvm
    table = jvm.org.apache.hadoop.fs.Path(path)
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(table):
        return None
    found = [s.getPath() for s in fs.listStatus(table)
             if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return max((p.toString() for p in found), default=None)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table that a job wrote to ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(version)


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the new version of the table at ``path`` and return the version's folder."""
    version = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(version)
    return version


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it, lineage cut."""
    return spark.read.schema(df.schema).parquet(write_version(df, path))
