"""Spark session defaults tuned for these jobs. Results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Every AQE update renders the plan for its listeners, which is slow in the detailed format.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike legacy INT96, this encoding has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sensor reports compress to a few bytes per row, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # By default, each batch folder gets its own listing task, which takes longer to start than to run.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A job has more stages than the default codegen cache holds, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("kerbline").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
