"""Session helpers: a tuned SparkSession and the shared folders jobs write to.

Jobs never pick machine-local folders. Outputs go under ``spark.shoplens.output.dir``
when that is set, else under the session's warehouse directory; streaming
progress and lineage checkpoints go under ``spark.checkpoint.dir`` when the
cluster names one. Both are read from the session; a fallback is only set
when the setting is absent (as in local tests).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.shoplens.output.dir"

# Settings every job is written against: adaptive execution re-plans joins
# and shuffle sizes from runtime statistics (runtime broadcast below the
# threshold, skew-join splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shoplens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _join(warehouse, "shoplens")


def output_path(spark: SparkSession, *parts: str) -> str:
    return _join(output_root(spark), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the output root is used. The
    path is stable across restarts, so streaming progress kept under it is
    found again after a stop.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return _join(output_root(spark), "_checkpoints")


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    return _join(checkpoint_root(spark), *parts)
