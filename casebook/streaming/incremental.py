"""Restart-safe maintenance of keyed result tables from a file stream.

A result is kept as a log-structured table. Each micro-batch adds one *run*: its
own rows, reduced to what the result needs of them. A batch neither reads nor
rewrites what earlier ones left, so its cost follows its size, however long the
stream has been going. Reading the table merges the runs.

After a stream has caught up, small runs are merged into larger ones. Each run
that is left is larger than all later ones together, so there are few, and old
rows are rewritten only when as many new ones have come.

A batch that is replayed after a failure adds a new version of the same run, of
which readers take the newest complete one, so that no row counts twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casebook.sources.storage import dataset_tag, latest_version, shared_dir, write_version


@dataclass(frozen=True)
class IncrementalJob:
    """One incrementally maintained table.

    ``version`` numbers the job's logic: a new version starts fresh state, so
    a changed rule is never mixed with runs written by the old one.
    ``split(batch)`` returns the batch's entries and its rejected rows (or None).
    ``combine(entries)`` reduces entries to as few as the result needs, and gives
    the same whether applied once or to parts first. ``result(entries)`` makes the
    result's rows from all combined entries.
    """

    name: str
    version: int
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]
    combine: Callable[[DataFrame], DataFrame]
    result: Callable[[DataFrame], DataFrame]


def job_dir(spark: SparkSession, source_root: str, job: IncrementalJob) -> str:
    """Folder holding one job's checkpoint, quarantine and runs."""
    return f"{shared_dir(spark)}/streams/{dataset_tag(source_root)}/{job.name}-v{job.version}"


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop filesystem of ``path``, and the path as that filesystem's object."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def live_runs(spark: SparkSession, base: str) -> list[tuple[int, int, str]]:
    """First batch, last batch and folder of the runs that hold the table, in order of batches.

    Where runs overlap, the longer one was merged from the others.
    """
    fs, folder = _filesystem(spark, f"{base}/runs")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    live: list[tuple[int, int, str]] = []
    for first, last in sorted((tuple(map(int, name.split("-"))) for name in names), key=lambda run: (run[0], -run[1])):
        if not live or first > live[-1][1]:
            version = latest_version(spark, f"{base}/runs/{first}-{last}")
            if version:
                live.append((first, last, version))
    return live


def process_batch(spark: SparkSession, job: IncrementalJob, base: str, batch: DataFrame, batch_id: int) -> str:
    """Add one micro-batch's run, and its rejected rows to the quarantine; returns the run's folder."""
    entries, rejected = job.split(batch)
    if rejected is not None:
        write_version(rejected, f"{base}/quarantine/{batch_id}")
    return write_version(job.combine(entries), f"{base}/runs/{batch_id}-{batch_id}")


def merge_runs(spark: SparkSession, job: IncrementalJob, base: str) -> list[str]:
    """Merge the latest runs until each is larger than all after it; returns the folders no longer needed."""
    runs = live_runs(spark, base)
    sizes = []
    for _, _, path in runs:
        fs, folder = _filesystem(spark, path)
        sizes.append(fs.getContentSummary(folder).getLength())
    start = next((i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1:])), None)
    if start is None:
        return []
    paths = [path for _, _, path in runs[start:]]
    write_version(job.combine(spark.read.parquet(*paths)), f"{base}/runs/{runs[start][0]}-{runs[-1][1]}")
    return paths


def run_to_completion(spark: SparkSession, job: IncrementalJob, stream: DataFrame,
                      source_root: str) -> DataFrame:
    """Process everything available in ``stream`` and return the result table.

    Progress is checkpointed under the shared folder, so a stopped run resumes
    from the last committed batch; rerunning after completion adds nothing.
    Runs that this call wrote and then merged are removed; merged runs of
    earlier calls stay for those who still read them.
    """
    base = job_dir(spark, source_root, job)
    written: set[str] = set()

    def batch(df: DataFrame, batch_id: int) -> None:
        written.add(process_batch(spark, job, base, df, batch_id))

    query = (stream.writeStream
             .foreachBatch(batch)
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    for path in merge_runs(spark, job, base):
        # Filesystems may add a scheme to the paths that they list.
        if any(path.endswith(own) for own in written):
            fs, folder = _filesystem(spark, path)
            fs.delete(folder, True)
    paths = [path for _, _, path in live_runs(spark, base)]
    entries = spark.read.parquet(*paths) if paths else job.split(spark.createDataFrame([], stream.schema))[0]
    return job.result(job.combine(entries))
