"""The raw landing store: each current feed response kept as received.

Layout: ``<root>/run_date=YYYY-MM-DD/part-*.txt``, plus ``<root>/_manifest`` (Parquet)
recording the doc_id and fetch time stored for every (run_date, segment). A file holds
many responses, so the number of files follows the amount of text and not the number of
documents. Each response is a line with its segment (URL-encoded), the text as received, and
the record separator U+001E. That character cannot occur in JSON; where another
text has it, it is escaped.

Landing compares the current documents with the manifest and writes only the run
dates with a changed document, by dynamic partition overwrite, so other days' files
are never rewritten. Reading takes the run date from the folder name and the segment from
the line before the text, never from the body, and a run-date range prunes the folders read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.plans.sizing import broadcast_if_small
from perigee.plans.workspace import cut_lineage, latest_version, write_version

MANIFEST = "_manifest"
KEY = ["run_date", "segment"]
RAW_SCHEMA = "value STRING, run_date DATE"
SEPARATOR, ESCAPE = "\x1e", "\x1b"


def _record() -> Column:
    """A response as it is stored."""
    escaped = F.replace(F.replace("body", F.lit(ESCAPE), F.lit(ESCAPE + "0")), F.lit(SEPARATOR), F.lit(ESCAPE + "1"))
    return F.concat(F.url_encode("segment"), F.lit("\n"), escaped)


def read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_version(spark, f"{root}/{MANIFEST}")
    return spark.read.parquet(path) if path else None


def land(current: DataFrame, root: str) -> int:
    """Store the bodies of ``current`` documents whose stored copy is missing or older.

    ``current`` has run_date, segment, doc_id, fetched_at, body (one row per
    run_date and segment). Returns the number of documents written.
    """
    spark = current.sparkSession
    keys = current.select(*KEY, "doc_id", "fetched_at")
    stored = read_manifest(spark, root)
    changed = keys
    if stored is not None:
        # The newest fetch wins; of two made at the same time, the one with the larger id.
        held = stored.select(*KEY, F.struct("fetched_at", "doc_id").alias("held"))
        changed = keys.join(held, KEY, "left").where(
            F.col("held").isNull() | (F.struct("fetched_at", "doc_id") > F.col("held"))).drop("held")
    changed = cut_lineage(changed)
    n = changed.count()
    if n == 0:
        return 0
    bodies = current.join(broadcast_if_small(changed.select("doc_id")), "doc_id", "left_semi").select(*KEY, "body")
    if stored is not None:
        # The other documents of a changed run date are written again with it.
        days = [r[0] for r in changed.select("run_date").distinct().collect()]
        kept = read_raw(spark, root).where(F.col("run_date").isin(days))
        bodies = bodies.unionByName(cut_lineage(kept.join(broadcast_if_small(changed.select(*KEY)), KEY, "left_anti")))
    # By range, so that a run date is written by few tasks and a large one by several.
    (bodies.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *KEY)
     .select(_record().alias("value"), "run_date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("lineSep", SEPARATOR)
     .partitionBy("run_date")
     .text(root))
    manifest = changed if stored is None else stored.join(changed.select(*KEY), KEY, "left_anti").unionByName(
        changed.select(*stored.columns)
    )
    write_version(manifest, f"{root}/{MANIFEST}")
    return n


def read_raw(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """(run_date, segment, body) of landed documents, optionally for [start, end] only."""
    df = spark.read.schema(RAW_SCHEMA).option("lineSep", SEPARATOR).text(root)
    if start is not None:
        df = df.where(F.col("run_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("run_date") <= F.lit(end))
    head = F.instr("value", "\n")
    body = F.replace(F.replace(F.substring("value", head + 1, F.length("value")), F.lit(ESCAPE + "1"), F.lit(SEPARATOR)),
                     F.lit(ESCAPE + "0"), F.lit(ESCAPE))
    return df.select("run_date", F.url_decode(F.substring("value", F.lit(1), head - 1)).alias("segment"), body.alias("body"))


def landed_documents(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Landed documents with their manifest entry: run_date, segment, doc_id, fetched_at, body."""
    raw = read_raw(spark, root, start, end)
    manifest = read_manifest(spark, root)
    return raw.join(manifest.select(*KEY, "doc_id", "fetched_at"), KEY, "inner").select(
        *KEY, "doc_id", "fetched_at", "body"
    )
