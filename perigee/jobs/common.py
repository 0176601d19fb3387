"""Shared pieces of the runnable jobs: session settings and default parameters.

Jobs read their input tables from one folder (``data_dir``) and, where they
write, keep their tables under the shared workspace folder. Date parameters
default to the feed's run span, so a job run without arguments covers the
data at hand: the latest run date for one-day jobs, the whole span for ranges.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from perigee.session import configure
from perigee.sources import tables


@dataclass(frozen=True)
class RunSpan:
    first: dt.date
    last: dt.date


def prepare(spark: SparkSession) -> SparkSession:
    return configure(spark)


def run_span(spark: SparkSession, data_dir: str) -> RunSpan:
    """First and last run date of the feed (a narrow two-value aggregate)."""
    row = tables.feed_documents(spark, data_dir).agg(
        F.min("run_date").alias("first"), F.max("run_date").alias("last")
    ).first()
    return RunSpan(row["first"], row["last"])


# The same defaults, written for SQL checks over tables registered by name.
LAST_RUN_DATE_SQL = "(SELECT max(run_date) FROM feed_documents)"
FIRST_RUN_DATE_SQL = "(SELECT min(run_date) FROM feed_documents)"


_STORES: dict[tuple, str] = {}


def _input_key(spark: SparkSession, data_dir: str) -> tuple:
    """Stands for the current files of the observation table in this application."""
    from perigee.plans.workspace import file_state

    return spark.sparkContext.applicationId, file_state(spark, f"{data_dir.rstrip('/')}/neo_observations.parquet")


def observation_store(spark: SparkSession, data_dir: str) -> str:
    """The observation table of ``data_dir`` as a stored, day-partitioned table.

    Written once per application and state of the input files into the shared
    workspace and reused by the read-only jobs (lookups, bounded scans).
    """
    from perigee.plans.load import copy_table
    from perigee.plans.workspace import new_folder, path_exists

    key = _input_key(spark, data_dir)
    path = _STORES.get(key)
    if path is None or not path_exists(spark, path):
        path = new_folder(spark, "observations")
        copy_table(tables.observations(spark, data_dir), path)
        _STORES[key] = path
    return path


def fresh_store(spark: SparkSession, data_dir: str) -> str:
    """A new stored copy of the observation table, for jobs that change it.

    Copied file by file from the application's stored table, so every load job
    starts from the same rows without rewriting them.
    """
    from perigee.plans.load import copy_table
    from perigee.plans.workspace import copy_folder, is_local_path, new_folder

    source = observation_store(spark, data_dir)
    path = new_folder(spark, "observations")
    if is_local_path(spark, path):
        copy_folder(spark, source, path)
    else:
        copy_table(tables.observations(spark, data_dir), path)
    return path


_SUMMARIES: dict[tuple, str] = {}


def fresh_summary(spark: SparkSession, data_dir: str) -> str:
    """A new stored copy of the daily summary of the observation table."""
    from perigee.plans import refresh
    from perigee.plans.workspace import copy_folder, is_local_path, new_folder, path_exists

    key = _input_key(spark, data_dir)
    source = _SUMMARIES.get(key)
    if source is None or not path_exists(spark, source):
        from perigee.operators import summary

        # Same rows as the stored table; the input is read instead of its day files.
        source = new_folder(spark, "daily-summary")
        refresh.write_summary(summary.daily_summary_with_sketch(tables.observations(spark, data_dir), exact=True), source)
        _SUMMARIES[key] = source
    path = new_folder(spark, "daily-summary")
    if is_local_path(spark, path):
        copy_folder(spark, source, path)
    else:
        refresh.write_summary(refresh.read_summary(spark, source, with_sketch=True), path)
    return path
