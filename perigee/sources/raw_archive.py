"""The raw archive: every version of each feed document, so a run date can be read as it once was.

The landing store keeps the current response only; the archive keeps all of them. Versions are
appended as compressed Parquet, those of one run date and segment next to each other, so that
their mostly equal texts compress well and a run-date range reads few row groups. A version's
number and the end of its validity depend on what comes later; they are worked out when reading,
from the narrow columns alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perigee.operators.documents import DOCUMENT_KEY, one_copy_each
from perigee.plans.sizing import broadcast_if_small
from perigee.plans.workspace import path_exists

STORED = [*DOCUMENT_KEY, "doc_id", "fetched_at", "body"]


def archive(fetches: DataFrame, root: str) -> None:
    """Add the successful fetches that the archive does not hold yet, bodies as received."""
    spark = fetches.sparkSession
    new = one_copy_each(fetches.where("http_status = 200")).select(*STORED)
    if path_exists(spark, root):
        new = new.join(broadcast_if_small(spark.read.parquet(root).select("doc_id")), "doc_id", "left_anti")
    (new.select(*STORED)
     .repartitionByRange(*DOCUMENT_KEY, "fetched_at", "doc_id")
     .sortWithinPartitions(*DOCUMENT_KEY, "fetched_at", "doc_id")
     .write.mode("append").option("compression", "zstd").parquet(root))


def versions(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The versions of every document, without their bodies.

    Columns: run_date, segment, version (from 1, by time of the fetch), doc_id, valid_from, valid_to
    (NULL for the last version).
    """
    order = Window.partitionBy(*DOCUMENT_KEY).orderBy("fetched_at", "doc_id")
    return _stored(spark, root, start, end).select(
        *DOCUMENT_KEY, F.row_number().over(order).alias("version"), "doc_id",
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"))


def read_archive(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """All versions with their bodies, optionally of the run dates from ``start`` to ``end`` only."""
    return _with_bodies(versions(spark, root, start, end), _stored(spark, root, start, end))


def restore(spark: SparkSession, root: str, as_of: dt.datetime, start: dt.date | None = None,
            end: dt.date | None = None) -> DataFrame:
    """Every document as it was known at ``as_of``; those first fetched later are left out."""
    known = versions(spark, root, start, end).where(F.col("valid_from") <= F.lit(as_of))
    chosen = known.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(as_of)))
    return _with_bodies(chosen, _stored(spark, root, start, end))


def _stored(spark: SparkSession, root: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    rows = spark.read.parquet(root)
    if start is not None:
        rows = rows.where(F.col("run_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("run_date") <= F.lit(end))
    return rows


def _with_bodies(chosen: DataFrame, stored: DataFrame) -> DataFrame:
    return stored.select("doc_id", "body").join(broadcast_if_small(chosen), "doc_id").select(*chosen.columns, "body")
