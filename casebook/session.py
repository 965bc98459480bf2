"""SparkSession construction with the settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (partition coalescing and
# skew-join splitting), UTC session time, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str | None = None,
    app_name: str = "casebook",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults plus ``conf`` overrides.

    On a cluster leave ``master`` unset so the submitter decides; pass
    ``spark.sql.shuffle.partitions`` sized to the data in ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
