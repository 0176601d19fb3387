"""Loading feed days into the stored observation table.

The daily load replaces the run date's partition with the day's batch and
appends the batch rows dated on other days. Loading a set of run dates R in
one job gives the same table as loading them one by one in date order:

* stored rows dated NULL or outside R stay;
* batch rows dated d in R are kept when d is not after their own run date
  (a later day's load would have replaced them otherwise);
* batch rows dated NULL or outside R are appended, except those equal on every
  column but the load time to a stored row that stays. This makes a re-run of
  the same days change nothing.

A run date is skipped (and reported) when any of its current documents is not
JSON or breaks a loader rule; R holds the remaining days whose batch has rows.

Plain Parquet has no transactions, so each step is safe to repeat: the rows to
write are materialised before the table is touched, day partitions are
replaced by dynamic partition overwrite, and appended rows are re-checked
against the table on a re-run. Lists of days handled on the driver are
calendar dates, bounded by the span of the feed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.operators import documents as D
from perigee.operators import flatten as FL
from perigee.plans import layout
from perigee.plans.sizing import broadcast_if_small, rows_not_in
from perigee.plans.workspace import cut_lineage, path_exists, staged
from perigee.sources.tables import OBSERVATION_COLUMNS, OBSERVATION_VALUE_COLUMNS, PARTITION_COLUMN


@dataclass
class LoadOutcome:
    """What a load did."""

    loaded_days: list[dt.date]
    skipped_days: list[dt.date]
    touched_dates: list[dt.date | None]
    failing_documents: DataFrame | None = None


def plan_days(status: DataFrame) -> tuple[list[dt.date], list[dt.date]]:
    """(loaded days R, skipped days) from the document verdicts."""
    per_day = status.groupBy("run_date").agg(
        F.max(F.col("verdict").isin(*D.BLOCKING_VERDICTS).cast("int")).alias("blocked"),
        F.max((F.col("verdict") == D.OK).cast("int")).alias("has_rows"),
    ).collect()
    skipped = sorted(r["run_date"] for r in per_day if r["blocked"])
    loaded = sorted(r["run_date"] for r in per_day if not r["blocked"] and r["has_rows"])
    return loaded, skipped


def parse_once(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(status, rows) of current documents from a single, materialised parse.

    ``status`` is (run_date, segment, doc_id, verdict); ``rows`` are the
    flattened rows of valid documents tagged with run_date. A document is judged from
    its flattened rows, so its objects are gone through once.
    """
    keep = [*D.DOCUMENT_KEY, "doc_id"]
    found = staged(FL.rows_with_findings(D.with_parsed(current), keep), "parsed")
    status = cut_lineage(FL.document_verdicts(found, keep))
    failed = broadcast_if_small(status.where(F.col("verdict") == D.FAILED).select(*keep)).alias("failed")
    same = [F.col(f"row.{c}").eqNullSafe(F.col(f"failed.{c}")) for c in keep]
    rows = found.where("is_row").alias("row").join(failed, same, "left_anti").select("run_date", *OBSERVATION_VALUE_COLUMNS)
    return status, rows


def stored_rows_on(spark: SparkSession, store: str, dates: list[dt.date | None]) -> DataFrame:
    """Stored rows of the given dates only (partition-pruned; NULL selects the NULL partition)."""
    real = [d for d in dates if d is not None]
    cond = F.col(PARTITION_COLUMN).isin(real) if real else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(PARTITION_COLUMN).isNull()
    return layout.read_table(spark, store).where(cond)


def not_stored(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Rows with no equal stored row (every column but the load time, NULL equal to NULL)."""
    dates = [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]
    if not dates:
        return rows
    return rows_not_in(rows, stored_rows_on(spark, store, dates), OBSERVATION_VALUE_COLUMNS)


def empty_partition(spark: SparkSession, store: str, day: dt.date) -> None:
    """Replace one day partition with no rows."""
    schema = layout.read_table(spark, store).drop(PARTITION_COLUMN).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(
        f"{store}/{PARTITION_COLUMN}={day.isoformat()}"
    )


def apply_batch(spark: SparkSession, store: str, batch: DataFrame, loaded: list[dt.date],
                loaded_at: dt.datetime) -> list[dt.date | None]:
    """Write a tagged batch of the loaded days R into the store; returns the dates touched.

    ``batch`` should be materialised (it is read several times). The R
    partitions are replaced from the batch alone. The rows to append are
    checked against, and then written into, partitions outside R, so they are
    materialised before that write.
    """
    stamp = F.lit(loaded_at).cast("timestamp").alias("ingestion_timestamp")
    date = F.col(PARTITION_COLUMN)
    in_r = date.isin(loaded) if loaded else F.lit(False)
    replacing = batch.where(in_r & (date <= F.col("run_date"))).select(*OBSERVATION_VALUE_COLUMNS, stamp)
    appending = batch.where(date.isNull() | ~in_r).select(*OBSERVATION_VALUE_COLUMNS)
    appending = cut_lineage(not_stored(spark, store, appending).select(*OBSERVATION_VALUE_COLUMNS, stamp))

    replaced_days = {r[0] for r in replacing.select(PARTITION_COLUMN).distinct().collect()}
    if replaced_days:
        layout.clustered_write(replacing.select(*OBSERVATION_COLUMNS), store, mode="overwrite")
    for day in loaded:
        if day not in replaced_days:
            empty_partition(spark, store, day)
    appended_days = [r[0] for r in appending.select(PARTITION_COLUMN).distinct().collect()]
    if appended_days:
        layout.clustered_write(appending.select(*OBSERVATION_COLUMNS), store, mode="append")
    return sorted(set(loaded) | set(appended_days), key=lambda d: (d is None, d))


def load_documents(spark: SparkSession, current: DataFrame, store: str, days: list[dt.date],
                   loaded_at: dt.datetime) -> LoadOutcome:
    """Load the given run dates' current documents into the store in one job."""
    scoped = current.where(F.col("run_date").isin(days)) if days else current.limit(0)
    status, rows = parse_once(scoped)
    loaded, skipped = plan_days(status)
    failing = status.where(F.col("verdict").isin(*D.BLOCKING_VERDICTS))
    if not loaded:
        return LoadOutcome([], skipped, [], failing)
    batch = rows.where(F.col("run_date").isin(loaded))
    touched = apply_batch(spark, store, batch, loaded, loaded_at)
    return LoadOutcome(loaded, skipped, touched, failing)


def copy_table(source: DataFrame, store: str) -> None:
    """Write observations as a new stored table (day partitions, clustered)."""
    layout.clustered_write(source.select(*OBSERVATION_COLUMNS), store, mode="overwrite")


def ensure_store(spark: SparkSession, store: str, schema) -> None:
    if not path_exists(spark, store):
        layout.clustered_write(spark.createDataFrame([], schema), store, mode="overwrite")


def replay_plan(stored: DataFrame, batch: DataFrame, loaded: list[dt.date],
                stamps: dict[dt.date, dt.datetime]) -> tuple[DataFrame, DataFrame]:
    """The result of applying the daily rule to each day of ``loaded`` in date order.

    Set-based form of the day-by-day loop. A day p in R ends with its own
    on-day rows plus the rows later days list for p; a date outside R keeps
    its stored rows plus what the days list for it. In both cases a listed row
    is appended only by the first day listing it, and only when no equal row
    was there to begin with: afterwards it is "already stored" for every later
    day. Rows a day lists for a later day p of R are removed when p is loaded,
    so they never count.

    Returns ``(replacing, appending)``: the full new content of the R
    partitions, and the rows to append to all other partitions.
    """
    values = OBSERVATION_VALUE_COLUMNS
    date, run_date = F.col(PARTITION_COLUMN), F.col("run_date")
    in_r = date.isin(loaded)
    stamp_map = F.create_map(*[x for d in loaded for x in (F.lit(d), F.lit(stamps[d]).cast("timestamp"))])

    on_day = batch.where(date == run_date).select(*values, stamp_map[run_date].alias("ingestion_timestamp"))
    listed = batch.where(
        (date.isNull() | (date != run_date)) & (date.isNull() | ~in_r | (run_date > date))
    )
    first = (
        listed.groupBy(*values, "run_date").agg(F.count(F.lit(1)).alias("m"))
        .groupBy(*values).agg(F.min(F.struct("run_date", "m")).alias("first"))
    )
    # Only the dates rows are listed for can hold an equal row: read just those partitions.
    dates = [r[0] for r in first.select(PARTITION_COLUMN).distinct().collect()]
    real = [d for d in dates if d is not None]
    wanted = (date.isin(real) if real else F.lit(False)) | (date.isNull() if None in dates else F.lit(False))
    base = stored.where(wanted & (date.isNull() | ~in_r)).select(*values).unionByName(
        on_day.where(wanted).select(*values)
    )
    fresh = rows_not_in(first, base, values)
    appended = fresh.select(
        *values,
        F.explode(F.array_repeat(stamp_map[F.col("first.run_date")], F.col("first.m").cast("int")))
        .alias("ingestion_timestamp"),
    )
    replacing = on_day.unionByName(appended.where(in_r))
    appending = appended.where(date.isNull() | ~in_r)
    return replacing, appending


def write_replacement(spark: SparkSession, store: str, replacing: DataFrame, appending: DataFrame,
                      loaded: list[dt.date]) -> list[dt.date | None]:
    """Replace the R partitions and append the other rows; both sets are materialised first."""
    replacing = cut_lineage(replacing.select(*OBSERVATION_COLUMNS))
    appending = cut_lineage(appending.select(*OBSERVATION_COLUMNS))
    replaced_days = {r[0] for r in replacing.select(PARTITION_COLUMN).distinct().collect()}
    if replaced_days:
        layout.clustered_write(replacing, store, mode="overwrite")
    for day in loaded:
        if day not in replaced_days:
            empty_partition(spark, store, day)
    appended_days = [r[0] for r in appending.select(PARTITION_COLUMN).distinct().collect()]
    if appended_days:
        layout.clustered_write(appending, store, mode="append")
    return sorted(set(loaded) | set(appended_days), key=lambda d: (d is None, d))
