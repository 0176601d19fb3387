"""Continuous ingestion of feed fetches with Structured Streaming.

Fetches arrive as files in an inbox folder and are read with the file stream
source; each micro-batch is handled by a ``foreachBatch`` function that calls
the batch operators. Progress is kept in the stream's checkpoint, so a stopped
query resumes where it left off, and every step of a micro-batch is safe to
repeat, so a replayed batch or re-read rows change nothing.

Incremental ingest keeps, under one root folder:

* ``raw/``       - the landed current documents (raw store with its manifest);
* ``base/``      - the starting observation table, never changed;
* ``staged/``    - flattened rows of every current run date, by run_date;
* ``status/``    - per run date and segment: doc_id and verdict staged;
* ``table/``     - the resulting observation table, by observation_date;
* ``summary/``   - the daily summary, by observation_date;
* ``pending/``   - a small log of run dates and dates being reprocessed.

``status/``, ``pending/`` and the manifest are replaced as versions, so a stop at any
moment leaves the old or the new state, and the next start redoes what is pending.

A micro-batch finds the fetches that replace a current document, records the
affected run dates and observation dates in ``pending/`` first, lands and
stages those days, then recomputes only the touched partitions of ``table/``
from ``base/`` and ``staged/`` with the multi-day load rule. The result always
equals a one-job backfill of every run date seen so far, with the documents
current at that point.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perigee.operators import census, checks, documents as D, summary as S
from perigee.plans import layout, refresh
from perigee.plans.load import empty_partition, parse_once, stored_rows_on
from perigee.plans.sizing import broadcast_if_small, rows_not_in
from perigee.plans.workspace import (
    copy_folder,
    cut_lineage,
    is_local_path,
    latest_version,
    path_exists,
    shared_root,
    write_version,
)
from perigee.sources import raw_store
from perigee.sources.tables import OBSERVATION_COLUMNS, OBSERVATION_VALUE_COLUMNS, PARTITION_COLUMN

FETCH_SCHEMA = (
    "doc_id BIGINT, run_date DATE, segment STRING, fetched_at TIMESTAMP, "
    "http_status INT, request_url STRING, body STRING"
)
PENDING_SCHEMA = "kind STRING, day DATE"
CENSUS_SCHEMA = (
    "run_date DATE, segment STRING, date_key STRING, n_date_keys BIGINT, element_count BIGINT, "
    "n_objects BIGINT, doc_id BIGINT, fetched_at TIMESTAMP, parses BOOLEAN"
)


def read_fetch_stream(spark: SparkSession, inbox: str, files_per_batch: int = 1) -> DataFrame:
    """Fetches as a stream, oldest files first."""
    return spark.readStream.schema(FETCH_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)


def newer_than_stored(fetches: DataFrame, stored_keys: DataFrame | None) -> DataFrame:
    """The batch's best fetch per (run_date, segment), where it beats the stored one.

    ``stored_keys`` has run_date, segment, doc_id, fetched_at of what is
    current so far. Error responses, copies and older fetches drop out.
    """
    best = D.current_documents(fetches)
    if stored_keys is None:
        return best
    # Only the stored entries of this batch's keys matter; the batch's key set
    # is small, so the (large) stored side is filtered without a shuffle and
    # the bodies then meet only those few entries.
    batch_keys = broadcast_if_small(best.select(*D.DOCUMENT_KEY))
    old = stored_keys.join(batch_keys, D.DOCUMENT_KEY, "left_semi").select(
        *D.DOCUMENT_KEY, F.col("doc_id").alias("old_id"), F.col("fetched_at").alias("old_at")
    )
    joined = best.join(broadcast_if_small(old), D.DOCUMENT_KEY, "left")
    newer = F.col("old_id").isNull() | (
        F.struct("fetched_at", "doc_id") > F.struct(F.col("old_at"), F.col("old_id"))
    )
    return joined.where(newer).drop("old_id", "old_at")


@dataclass(frozen=True)
class IngestFolders:
    root: str

    def __getattr__(self, name: str) -> str:
        if name in {"raw", "base", "staged", "status", "table", "summary", "pending", "quarantine",
                    "verifications", "reports", "checkpoint"}:
            return f"{self.root}/{name}"
        raise AttributeError(name)


def prepare_ingest(spark: SparkSession, folders: IngestFolders, starting_table: DataFrame) -> None:
    """Set up base, table and summary from the starting table (once)."""
    if layout.read_layout(spark, folders.base) is not None:  # written last
        return
    layout.clustered_write(starting_table.select(*OBSERVATION_COLUMNS), folders.table)
    refresh.build_summary(spark, folders.table, folders.summary)
    if is_local_path(spark, folders.root) and not path_exists(spark, folders.base):
        # The files just written, moved in when all are there.
        copy = f"{folders.base}-{uuid.uuid4().hex[:12]}"
        copy_folder(spark, folders.table, copy)
        layout.move_folder(spark, copy, folders.base)
    else:
        layout.clustered_write(starting_table.select(*OBSERVATION_COLUMNS), folders.base)


def _dates(df: DataFrame, column: str) -> set:
    return {r[0] for r in df.select(column).distinct().collect()}


def loaded_days(spark: SparkSession, folders: IngestFolders) -> list[dt.date]:
    """Run dates R: staged, with no failing current document, with rows."""
    status = latest_version(spark, folders.status)
    if status is None:
        return []
    per_day = spark.read.parquet(status).groupBy("run_date").agg(
        F.max(F.col("verdict").isin(*D.BLOCKING_VERDICTS).cast("int")).alias("blocked"),
        F.max((F.col("verdict") == D.OK).cast("int")).alias("has_rows"),
    )
    return sorted(r[0] for r in per_day.where("blocked = 0 AND has_rows = 1").select("run_date").collect())


def table_partitions(spark: SparkSession, folders: IngestFolders, dates: list, loaded: list[dt.date]) -> DataFrame:
    """Rows of ``dates`` in the resulting table, by the multi-day load rule."""
    date = F.col(PARTITION_COLUMN)
    in_r = date.isin(loaded) if loaded else F.lit(False)
    base = stored_rows_on(spark, folders.base, dates).where(date.isNull() | ~in_r)
    if not path_exists(spark, folders.staged):
        return base
    staged_rows = (
        spark.read.schema(_staged_schema()).parquet(folders.staged)
        .where(F.col("run_date").isin(loaded) if loaded else F.lit(False))
    )
    real = [d for d in dates if d is not None]
    wanted = (date.isin(real) if real else F.lit(False)) | (date.isNull() if None in dates else F.lit(False))
    staged_rows = staged_rows.where(wanted)
    on_r = staged_rows.where(in_r & (date <= F.col("run_date"))).select(*OBSERVATION_COLUMNS)
    off = staged_rows.where(date.isNull() | ~in_r)
    off = rows_not_in(off, base, OBSERVATION_VALUE_COLUMNS).select(*OBSERVATION_COLUMNS)
    return base.unionByName(on_r).unionByName(off)


def _staged_schema():
    from pyspark.sql import types as T

    from perigee.sources.tables import OBSERVATION_SCHEMA

    return T.StructType(list(OBSERVATION_SCHEMA.fields) + [T.StructField("run_date", T.DateType())])


class IncrementalIngest:
    """``foreachBatch`` handler: land, stage and reload the days a batch changes."""

    def __init__(self, folders: IngestFolders):
        self.folders = folders

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.process(batch)

    # -- pending log -------------------------------------------------------
    def _read_pending(self, spark):
        log = latest_version(spark, self.folders.pending)
        if log is None:
            return set(), set()
        rows = spark.read.schema(PENDING_SCHEMA).parquet(log).collect()
        return {r.day for r in rows if r.kind == "run"}, {r.day for r in rows if r.kind == "date"}

    def _write_pending(self, spark, runs, dates):
        data = [("run", d) for d in sorted(runs)] + [("date", d) for d in dates]
        write_version(spark.createDataFrame(data, PENDING_SCHEMA).coalesce(1), self.folders.pending)

    # -- one micro-batch ---------------------------------------------------
    def process(self, batch: DataFrame) -> None:
        spark = batch.sparkSession
        f = self.folders
        pending_runs, pending_dates = self._read_pending(spark)
        manifest = raw_store.read_manifest(spark, f.raw)
        winners = cut_lineage(newer_than_stored(batch, manifest))
        runs = _dates(winners, "run_date") | pending_runs
        if not runs:
            return
        run_list = sorted(runs)
        staged_before, staged_runs = set(), set()
        if path_exists(spark, f.staged):
            old = spark.read.schema(_staged_schema()).parquet(f.staged).where(F.col("run_date").isin(run_list))
            staged_before, staged_runs = _dates(old, PARTITION_COLUMN), _dates(old, "run_date")
        dates = pending_dates | staged_before | runs
        self._write_pending(spark, runs, dates)

        raw_store.land(winners, f.raw)
        current = raw_store.landed_documents(spark, f.raw).where(F.col("run_date").isin(run_list))
        status, parsed_rows = parse_once(current)
        failing = status.where(F.col("verdict").isin(*D.BLOCKING_VERDICTS))
        failing.write.mode("append").parquet(f.quarantine)
        stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("ingestion_timestamp")
        blocked = _dates(failing, "run_date")
        good_days = [d for d in run_list if d not in blocked]
        rows = parsed_rows.where(F.col("run_date").isin(good_days)).select(*OBSERVATION_VALUE_COLUMNS, stamp, "run_date")
        written = _dates(rows, "run_date")
        if written:
            # By range, so that one large day is written by several tasks.
            order = ["run_date", PARTITION_COLUMN, "neo_id", "epoch_close_approach"]
            rows.repartitionByRange(layout.write_tasks(spark), *order).sortWithinPartitions(*order).write.mode(
                "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(f.staged)
        # Only a day that had rows has any to remove.
        for day in sorted(staged_runs - written):
            spark.createDataFrame([], _staged_schema()).drop("run_date").write.mode("overwrite").parquet(
                f"{f.staged}/run_date={day.isoformat()}")
        old_status = latest_version(spark, f.status)
        if old_status is not None:
            status = spark.read.parquet(old_status).where(~F.col("run_date").isin(run_list)).unionByName(status)
        write_version(status, f.status)

        dates |= _dates(rows, PARTITION_COLUMN)
        self._write_pending(spark, runs, dates)
        date_list = sorted(dates, key=lambda d: (d is None, d))
        loaded = loaded_days(spark, f)
        fresh = cut_lineage(table_partitions(spark, f, date_list, loaded))
        present = _dates(fresh, PARTITION_COLUMN)
        if present:
            layout.clustered_write(fresh, f.table, mode="overwrite")
        for day in date_list:
            if day not in present:
                if day is None:
                    empty = spark.createDataFrame([], layout.read_table(spark, f.table).drop(PARTITION_COLUMN).schema)
                    empty.write.mode("overwrite").parquet(f"{f.table}/{PARTITION_COLUMN}=__HIVE_DEFAULT_PARTITION__")
                else:
                    empty_partition(spark, f.table, day)
        refresh.refresh_summary(spark, f.table, f.summary, date_list)
        table = layout.read_table(spark, f.table)
        S.verify_days(table, run_list).write.mode("append").parquet(f.verifications)
        touched = stored_rows_on(spark, f.table, date_list)
        (checks.check_report(touched, min(run_list), max(run_list))
         .withColumn("run_date", F.lit(max(run_list))).write.mode("append").parquet(f.reports))
        self._write_pending(spark, set(), [])


def start_incremental_ingest(spark: SparkSession, stream: DataFrame, starting_table: DataFrame,
                             root: str | None = None, every: str | None = None) -> tuple[StreamingQuery, IngestFolders]:
    """Start the ingest stream.

    With ``every`` (e.g. ``"30 minutes"``) it keeps running on that
    processing-time trigger; without it, it processes what is available and
    stops. Restarting with the same ``root`` resumes from its checkpoint.
    """
    folders = IngestFolders(root or f"{shared_root(spark)}/perigee/incremental")
    prepare_ingest(spark, folders, starting_table)
    writer = stream.writeStream.foreachBatch(IncrementalIngest(folders)).option(
        "checkpointLocation", folders.checkpoint
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start(), folders


def run_incremental_ingest(spark: SparkSession, stream: DataFrame, starting_table: DataFrame,
                           root: str | None = None) -> IngestFolders:
    """Process every fetch available in ``stream`` and stop (restartable)."""
    query, folders = start_incremental_ingest(spark, stream, starting_table, root)
    query.awaitTermination()
    return folders


# ---------------------------------------------------------------------------
# Streaming feed census


class CensusUpdate:
    """``foreachBatch`` handler: replace the census rows of re-fetched documents.

    The census table is partitioned by run date. A newer fetch rewrites its run date: the
    new document's rows and those of the date's other documents. Documents that do not parse keep
    a marker row (``parses`` false) so that they still replace older rows.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def table(self) -> str:
        return f"{self.root}/census"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        stored = spark.read.schema(CENSUS_SCHEMA).parquet(self.table).select(*D.DOCUMENT_KEY, "doc_id", "fetched_at").distinct() \
            if path_exists(spark, self.table) else None
        winners = cut_lineage(newer_than_stored(batch, stored))
        days = sorted(_dates(winners, "run_date"))
        if not days:
            return
        parsed = D.with_parsed(winners)
        rows = census.census_of(parsed).join(
            winners.select(*D.DOCUMENT_KEY, "doc_id", "fetched_at"), D.DOCUMENT_KEY
        ).withColumn("parses", F.lit(True))
        unparsed = F.when(F.col("doc").isNull(), F.array(F.lit(True)))
        markers = parsed.select(*D.DOCUMENT_KEY, "doc_id", "fetched_at", F.explode(unparsed).alias("m")).select(
            *D.DOCUMENT_KEY,
            F.lit(None).cast("string").alias("date_key"),
            F.lit(None).cast("bigint").alias("n_date_keys"),
            F.lit(None).cast("bigint").alias("element_count"),
            F.lit(None).cast("bigint").alias("n_objects"),
            "doc_id", "fetched_at", F.lit(False).alias("parses"),
        )
        # Materialised, as a write by range reads its rows twice and would parse every document again.
        rows = cut_lineage(rows.unionByName(markers))
        if stored is not None:
            old = spark.read.schema(CENSUS_SCHEMA).parquet(self.table).where(F.col("run_date").isin(days))
            kept = old.join(broadcast_if_small(winners.select(*D.DOCUMENT_KEY)), D.DOCUMENT_KEY, "left_anti")
            rows = rows.unionByName(cut_lineage(kept))
        # By range, so that a run date is written by few tasks and a large one by several.
        (rows.repartitionByRange(layout.write_tasks(spark), *D.DOCUMENT_KEY).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(self.table))


def read_census(spark: SparkSession, root: str) -> DataFrame:
    table = spark.read.schema(CENSUS_SCHEMA).parquet(f"{root.rstrip('/')}/census")
    return table.where("parses").select(
        "run_date", "segment", "date_key", "n_date_keys", "element_count", "n_objects"
    )


def run_streaming_census(spark: SparkSession, stream: DataFrame, root: str | None = None) -> str:
    root = root or f"{shared_root(spark)}/perigee/census-stream"
    query = (
        stream.writeStream.foreachBatch(CensusUpdate(root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return root
