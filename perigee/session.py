"""Session settings the jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job needs regardless of cluster size: UTC timestamps, ANSI
# arithmetic, adaptive execution (runtime coalescing and skew-join splitting).
JOB_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A JSON object may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session."""
    for key, value in JOB_CONFIG.items():
        spark.conf.set(key, value)
    return spark


def job_session(cores: int = 8) -> SparkSession:
    """The session at hand or the one ``spark-submit`` set up; without either, a local one."""
    if SparkSession.getActiveSession() is not None or "PYSPARK_GATEWAY_PORT" in os.environ:
        return configure(SparkSession.builder.getOrCreate())
    return local_session(cores=cores)


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "perigee") -> SparkSession:
    """A single-machine session for development, tests and benchmarks."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Output appears only when the whole job commits, so a failed append leaves no rows behind.
        .config("spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version", "1")
    )
    for key, value in JOB_CONFIG.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
