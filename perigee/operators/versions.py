"""What changes between successive fetches of one run date and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perigee.operators import documents as D
from perigee.operators import flatten as FL
from perigee.plans.sizing import broadcast_if_small
from perigee.plans.workspace import cut_lineage
from perigee.sources.tables import MEASURE_COLUMNS, OBSERVATION_VALUE_COLUMNS


def objects_of_fetches(fetches: DataFrame) -> DataFrame:
    """Every fetch's objects, each with a digest of its set of distinct rows.

    A document without rows keeps one entry with a NULL digest. Columns: run_date, segment,
    fetched_at, doc_id, verdict, neo_id, rows_digest.
    """
    version = [*D.DOCUMENT_KEY, "fetched_at", "doc_id"]
    received = D.one_copy_each(fetches).where(F.col("http_status") == 200).select(*version, "body")
    rows = FL.documents_and_rows(D.with_verdicts(received), version)
    # Adding 0 makes a negative zero a plain one.
    values = [(F.col(c) + 0.0 if c in MEASURE_COLUMNS else F.col(c)).alias(c) for c in OBSERVATION_VALUE_COLUMNS]
    row = F.when(F.col("is_row"), F.sha2(F.to_json(F.struct(*values)), 256))
    together = F.array_join(F.sort_array(F.collect_set(row)), "")
    digest = F.when(F.count(row) > 0, F.sha2(together, 256))
    return rows.groupBy(*version, "verdict", "neo_id").agg(digest.alias("rows_digest"))


def refetch_changes(fetches: DataFrame) -> DataFrame:
    """The objects that a later fetch added, removed or revised against the usable fetch before it.

    Usable are fetches that load or are empty. Objects are compared as sets of distinct flattened
    rows, so their order, repeats and the way numbers are written do not matter; rows without an
    id form one object. The first fetch of a run date and segment gives no rows.

    Each object meets its counterpart in one aggregation: it is sent to its own fetch as the
    new state and to the following fetch as the old one.

    Columns: run_date, segment, doc_id, previous_doc_id, neo_id, change.
    """
    objects = cut_lineage(objects_of_fetches(fetches).where(F.col("verdict").isin(D.OK, D.EMPTY)))
    order = Window.partitionBy(*D.DOCUMENT_KEY).orderBy("fetched_at", "doc_id")
    versions = objects.select(*D.DOCUMENT_KEY, "fetched_at", "doc_id").distinct().select(
        "doc_id", F.lag("doc_id").over(order).alias("before"), F.lead("doc_id").over(order).alias("after"))
    listed = objects.where(F.col("rows_digest").isNotNull()).join(broadcast_if_small(cut_lineage(versions)), "doc_id")
    sides = F.array(
        F.struct(F.col("doc_id").alias("later"), F.col("before").alias("earlier"), F.col("rows_digest").alias("new"), F.lit(None).cast("string").alias("old")),
        F.struct(F.col("after").alias("later"), F.col("doc_id").alias("earlier"), F.lit(None).cast("string").alias("new"), F.col("rows_digest").alias("old")),
    )
    compared = (
        listed.select(*D.DOCUMENT_KEY, "neo_id", F.explode(sides).alias("side"))
        .where("side.later IS NOT NULL AND side.earlier IS NOT NULL")
        .groupBy(*D.DOCUMENT_KEY, F.col("side.later").alias("doc_id"), F.col("side.earlier").alias("previous_doc_id"), "neo_id")
        .agg(F.max("side.new").alias("new"), F.max("side.old").alias("old"))
    )
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("new") != F.col("old"), "revised")
    )
    return compared.withColumn("change", change).where("change IS NOT NULL").select(
        *D.DOCUMENT_KEY, "doc_id", "previous_doc_id", "neo_id", "change")
