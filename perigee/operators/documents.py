"""Feed fetches: choosing the current document and judging each fetch.

A (run_date, segment) may be fetched many times. Its *current* document is the
HTTP 200 fetch with the latest ``fetched_at``, ties going to the larger
``doc_id``; a fetch delivered twice (same ``doc_id``) is one fetch.

The choice is made on the narrow key columns only, and that small key table is
materialised once. The bodies (up to a few MB each) are then picked by a
semi-join against it, broadcast when its size allows, so bodies are not
shuffled to find the latest fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from perigee.functions import json_fields as J
from perigee.plans.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small, spread
from perigee.plans.workspace import cut_lineage

DOCUMENT_KEY = ["run_date", "segment"]

# Verdicts, in the order they are tested.
HTTP_ERROR = "http_error"
INVALID_JSON = "invalid_json"
FAILED = "failed"
EMPTY = "empty"
OK = "ok"
BLOCKING_VERDICTS = (INVALID_JSON, FAILED)


def located(fetches: DataFrame) -> DataFrame | None:
    """``fetches`` with its rows' physical position (file, row), or None if not read from files.

    Copies of one fetch are identical, so choosing the copy at the smallest
    position keeps exactly one of them without comparing bodies.
    """
    try:
        return fetches.select(
            "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
        )
    except AnalysisException:
        return None


def current_keys(fetches: DataFrame) -> DataFrame:
    """(run_date, segment, doc_id, copies) of each current document.

    When the fetches come from files, also the position (``_file``, ``_row``)
    of the one copy to keep.
    """
    positioned = located(fetches)
    source = positioned if positioned is not None else fetches
    extra = [F.min(F.struct("_file", "_row")).alias("pos")] if positioned is not None else []
    per_doc = (
        source.where(F.col("http_status") == 200)
        .groupBy("doc_id")
        .agg(
            F.first("run_date").alias("run_date"),
            F.first("segment").alias("segment"),
            F.max("fetched_at").alias("fetched_at"),
            F.count(F.lit(1)).alias("copies"),
            *extra,
        )
    )
    carried = ["copies", "pos"] if positioned is not None else ["copies"]
    latest = F.max(F.struct("fetched_at", "doc_id", *carried))
    keys = per_doc.groupBy(*DOCUMENT_KEY).agg(latest.alias("latest"))
    cols = [*DOCUMENT_KEY, "latest.doc_id", "latest.copies"]
    if positioned is not None:
        cols += [F.col("latest.pos._file").alias("_file"), F.col("latest.pos._row").alias("_row")]
    return keys.select(*cols)


def repeated_ids(fetches: DataFrame) -> DataFrame:
    """doc_ids delivered more than once (identical copies); normally very few."""
    return fetches.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("doc_id")


def drop_copies(rows: DataFrame, repeated: DataFrame, sized: bool = False) -> DataFrame:
    """Keep one row per doc_id, for rows whose physical position is unknown.

    Single deliveries pass through untouched; only rows whose doc_id is in
    ``repeated`` go through a (small) shuffle to drop the copies. ``sized``
    says the caller has already bounded ``repeated`` (and broadcast it).
    """
    if not sized:
        repeated = broadcast_if_small(repeated)
    single = rows.join(repeated, "doc_id", "left_anti")
    copies = rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(copies)


def current_documents(fetches: DataFrame) -> DataFrame:
    """One row per (run_date, segment): its current fetch, body as received.

    Columns: run_date, segment, doc_id, fetched_at, body.
    """
    # The key table is small and used several times: materialise it once.
    keys = cut_lineage(current_keys(fetches))
    small = keys.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    out = [*DOCUMENT_KEY, "doc_id", "fetched_at", "body"]
    positioned = located(fetches)
    if positioned is not None:
        # One scan of the bodies keeps exactly the chosen copy of each current fetch.
        chosen = keys.select("doc_id", "_file", "_row")
        current = positioned.join(F.broadcast(chosen) if small else chosen, ["doc_id", "_file", "_row"], "left_semi")
        return spread(current.select(*out), fetches, "doc_id")
    rows = fetches.where(F.col("http_status") == 200).join(
        F.broadcast(keys.select("doc_id")) if small else keys.select("doc_id"), "doc_id", "left_semi"
    )
    # Repeated deliveries are a subset of the keys, so the same count bounds them.
    repeated = keys.where(F.col("copies") > 1).select("doc_id")
    repeated = F.broadcast(repeated) if small else broadcast_if_small(repeated)
    return spread(drop_copies(rows, repeated, sized=True).select(*out), fetches, "doc_id")


def one_copy_each(fetches: DataFrame) -> DataFrame:
    """Every fetch once (copies dropped), with one scan when positions are known."""
    positioned = located(fetches)
    if positioned is None:
        return drop_copies(fetches, repeated_ids(fetches))
    first = cut_lineage(
        positioned.groupBy("doc_id").agg(F.min(F.struct("_file", "_row")).alias("pos"))
        .select("doc_id", F.col("pos._file").alias("_file"), F.col("pos._row").alias("_row"))
    )
    return positioned.join(broadcast_if_small(first), ["doc_id", "_file", "_row"], "left_semi").select(*fetches.columns)


# ---------------------------------------------------------------------------
# Validation rules, evaluated per document with higher-order functions so the
# whole verdict is one projection over the parsed document (no shuffle).


def object_breaks_rule(obj: Column) -> Column:
    """An object whose own fields would make the loader fail."""
    diameter = J.field(obj, "estimated_diameter")
    meters = J.field(obj, "estimated_diameter.meters")
    return (
        J.is_null(J.field(obj, "name"))
        | J.is_null(diameter)
        | J.is_null(meters)
        | J.bad_number(J.field(obj, "estimated_diameter.meters.estimated_diameter_min"))
        | J.bad_number(J.field(obj, "estimated_diameter.meters.estimated_diameter_max"))
    )


def approach_breaks_rule(appr: Column) -> Column:
    """An approach whose fields would make the loader fail."""
    return (
        J.is_null(J.field(appr, "relative_velocity"))
        | J.is_null(J.field(appr, "miss_distance"))
        | J.bad_number(J.field(appr, "relative_velocity.kilometers_per_hour"), strip_commas=True)
        | J.bad_number(J.field(appr, "miss_distance.kilometers"), strip_commas=True)
        | J.bad_number(J.field(appr, "miss_distance.astronomical"))
        | J.bad_number(J.field(appr, "miss_distance.lunar"))
        | J.bad_date(J.field(appr, "close_approach_date"))
    )


def approaches(obj: Column) -> Column:
    """The approach list of an object, empty when absent or null."""
    return F.coalesce(J.as_list(obj, "close_approach_data"), F.array().cast("array<variant>"))


def object_rejected(obj: Column) -> Column:
    """An object that breaks a rule itself or through any of its approaches."""
    return F.coalesce(
        object_breaks_rule(obj) | F.exists(approaches(obj), approach_breaks_rule),
        F.lit(False),
    )


def objects_of(date_list: Column) -> Column:
    return F.coalesce(J.as_list(date_list), F.array().cast("array<variant>"))


def date_map(doc: Column) -> Column:
    """near_earth_objects as a map of date key to list (VARIANT)."""
    return J.as_map(doc, "near_earth_objects")


def document_fails(doc: Column) -> Column:
    """True if loading this document would fail the day."""
    lists = F.map_values(F.coalesce(date_map(doc), F.create_map().cast("map<string,variant>")))
    bad_list = F.exists(
        lists,
        lambda lst: J.is_null(lst) | F.exists(objects_of(lst), object_rejected),
    )
    return F.coalesce(J.is_null(J.field(doc, "near_earth_objects")) | bad_list, F.lit(False))


def document_yields_rows(doc: Column) -> Column:
    """True if at least one listed object has at least one approach."""
    lists = F.map_values(F.coalesce(date_map(doc), F.create_map().cast("map<string,variant>")))
    return F.exists(lists, lambda lst: F.exists(objects_of(lst), lambda o: F.size(approaches(o)) > 0))


def verdict(http_status: Column, doc: Column) -> Column:
    return (
        F.when(http_status != 200, F.lit(HTTP_ERROR))
        .when(doc.isNull(), F.lit(INVALID_JSON))
        .when(document_fails(doc), F.lit(FAILED))
        .when(~document_yields_rows(doc), F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )


def with_parsed(docs: DataFrame) -> DataFrame:
    """Add ``doc``, the body parsed once into a VARIANT (NULL when not JSON)."""
    return docs.withColumn("doc", J.parse_document(F.col("body")))


def with_verdicts(current: DataFrame) -> DataFrame:
    """Current documents with ``doc`` (parsed) and ``verdict``."""
    return with_parsed(current).withColumn("verdict", verdict(F.lit(200), F.col("doc")))


def document_validation(fetches: DataFrame) -> DataFrame:
    """A verdict for every distinct fetch, and whether it is the current one.

    Columns: doc_id, run_date, segment, is_current, verdict.
    """
    keys = broadcast_if_small(cut_lineage(current_keys(fetches)))
    per_doc = spread(
        one_copy_each(fetches).select("doc_id", "run_date", "segment", "http_status", "body"),
        fetches,
        "doc_id",
    )
    judged = per_doc.withColumn(
        "doc", F.when(F.col("http_status") == 200, J.parse_document(F.col("body")))
    )
    return (
        judged.join(keys.select("doc_id", F.lit(True).alias("is_current")), "doc_id", "left")
        .select(
            "doc_id",
            "run_date",
            "segment",
            F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current"),
            verdict(F.col("http_status"), F.col("doc")).alias("verdict"),
        )
    )
