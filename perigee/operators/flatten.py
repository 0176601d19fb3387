"""Flattening feed documents into observation rows.

A document maps date keys to lists of objects, each object listing its close
approaches. Flattening is three ``explode`` generators over the parsed VARIANT
(date map, object list, approach list) followed by one projection, all inside
the scan stage: no shuffle and no Python.

Defaults apply only to absent keys; JSON null stays NULL. Objects without
approaches (absent, null or empty list) produce no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perigee.functions import json_fields as J
from perigee.operators import documents as D

FLAT_COLUMNS = [
    "run_date",
    "segment",
    "neo_id",
    "neo_reference_id",
    "name",
    "observation_date",
    "epoch_close_approach",
    "absolute_magnitude_h",
    "estimated_diameter_min_meters",
    "estimated_diameter_max_meters",
    "is_potentially_hazardous",
    "is_sentry_object",
    "relative_velocity_kmh",
    "miss_distance_km",
    "miss_distance_astronomical",
    "miss_distance_lunar",
    "orbiting_body",
    "nasa_jpl_url",
]


def object_fields(obj: Column) -> dict[str, Column]:
    """Per-object columns, with the loader's defaults for absent keys."""
    meters = "estimated_diameter.meters"
    return {
        "neo_id": J.text_or(J.field(obj, "id"), None),
        "neo_reference_id": J.text_or(J.field(obj, "neo_reference_id"), None),
        "name": F.coalesce(J.strip(J.as_text(J.field(obj, "name"))), F.lit("")),
        "absolute_magnitude_h": J.to_number(J.field(obj, "absolute_magnitude_h")),
        "estimated_diameter_min_meters": J.to_number(J.field(obj, f"{meters}.estimated_diameter_min")),
        "estimated_diameter_max_meters": J.to_number(J.field(obj, f"{meters}.estimated_diameter_max")),
        "is_potentially_hazardous": J.flag_or(J.field(obj, "is_potentially_hazardous_asteroid"), False),
        "is_sentry_object": J.flag_or(J.field(obj, "is_sentry_object"), False),
        "nasa_jpl_url": J.text_or(J.field(obj, "nasa_jpl_url"), ""),
    }


def approach_fields(appr: Column) -> dict[str, Column]:
    """Per-approach columns, with the loader's defaults for absent keys."""
    return {
        "observation_date": J.to_date(J.field(appr, "close_approach_date")),
        "epoch_close_approach": F.try_variant_get(J.field(appr, "epoch_date_close_approach"), "$", "bigint"),
        "relative_velocity_kmh": J.to_number(
            J.field(appr, "relative_velocity.kilometers_per_hour"), strip_commas=True
        ),
        "miss_distance_km": J.to_number(J.field(appr, "miss_distance.kilometers"), strip_commas=True),
        "miss_distance_astronomical": J.to_number(J.field(appr, "miss_distance.astronomical")),
        "miss_distance_lunar": J.to_number(J.field(appr, "miss_distance.lunar")),
        "orbiting_body": J.text_or(J.field(appr, "orbiting_body"), "Earth"),
    }


def listed_objects(parsed: DataFrame, keep: list[str], only: Column | None = None) -> DataFrame:
    """One row per listed object: ``keep`` columns, date_key, object (VARIANT).

    Date keys mapped to null or to a non-list give no rows. ``only`` selects
    the documents to unnest. It is applied inside the generator rather than as
    a filter: a filter on a column computed from the parsed document would be
    pushed below the parse and repeat it.
    """
    dates = D.date_map(F.col("doc"))
    if only is not None:
        dates = F.when(only, dates)
    lists = parsed.select(*keep, F.explode(dates).alias("date_key", "date_list"))
    return lists.select(*keep, "date_key", F.explode(D.objects_of(F.col("date_list"))).alias("obj"))


def approach_rows(objects: DataFrame, keep: list[str]) -> DataFrame:
    """Explode objects into (object, approach) rows with the typed columns."""
    obj = F.col("obj")
    with_appr = objects.select(*keep, "obj", F.explode(D.approaches(obj)).alias("appr"))
    cols = {**object_fields(obj), **approach_fields(F.col("appr"))}
    return with_appr.select(*keep, *[cols[c].alias(c) for c in FLAT_COLUMNS if c in cols])


def flatten_documents(judged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten documents judged 'ok' into observation rows (with date_key)."""
    keep = keep or ["run_date", "segment", "doc_id"]
    objects = listed_objects(judged, keep, only=F.col("verdict") == D.OK)
    return approach_rows(objects, keep + ["date_key"])


def flatten_feed(fetches: DataFrame) -> DataFrame:
    """Observation rows of the current valid documents.

    Columns: run_date, segment and the 16 observation values (no load time).
    """
    judged = D.with_verdicts(D.current_documents(fetches))
    return flatten_documents(judged).select(*FLAT_COLUMNS)


def skipped_objects(fetches: DataFrame) -> DataFrame:
    """Objects of valid current documents that list no approaches.

    Columns: run_date, segment, date_key, neo_id, name.
    """
    judged = D.with_verdicts(D.current_documents(fetches))
    objects = listed_objects(judged, ["run_date", "segment"], only=F.col("verdict") == D.OK)
    fields = object_fields(F.col("obj"))
    return objects.where(F.size(D.approaches(F.col("obj"))) == 0).select(
        "run_date", "segment", "date_key", fields["neo_id"].alias("neo_id"), fields["name"].alias("name")
    )


def off_day_approaches(fetches: DataFrame) -> DataFrame:
    """Flattened approaches dated on another day than the key they are listed under.

    A day reload replaces only its own date, so these rows outlive reloads.
    Columns: run_date, segment, date_key, neo_id, observation_date,
    epoch_close_approach.
    """
    judged = D.with_verdicts(D.current_documents(fetches))
    rows = flatten_documents(judged)
    key_date = F.when(J.date_text_ok(F.col("date_key")), F.try_to_date("date_key", "yyyy-MM-dd"))
    off = F.col("observation_date").isNull() | ~F.col("observation_date").eqNullSafe(key_date)
    return rows.where(off).select(
        "run_date", "segment", "date_key", "neo_id", "observation_date", "epoch_close_approach"
    )


def reject_reason_of_object(obj: Column) -> Column:
    """Why an object is rejected (NULL if it is not)."""
    meters = "estimated_diameter.meters"
    appr_bad = F.exists(D.approaches(obj), D.approach_breaks_rule)
    return (
        F.when(J.is_null(J.field(obj, "name")), F.lit("name is null"))
        .when(J.is_null(J.field(obj, "estimated_diameter")), F.lit("estimated_diameter is null"))
        .when(J.is_null(J.field(obj, meters)), F.lit("estimated_diameter.meters is null"))
        .when(J.bad_number(J.field(obj, f"{meters}.estimated_diameter_min")),
              F.lit("estimated_diameter_min is null or not numeric"))
        .when(J.bad_number(J.field(obj, f"{meters}.estimated_diameter_max")),
              F.lit("estimated_diameter_max is null or not numeric"))
        .when(F.coalesce(appr_bad, F.lit(False)), F.lit("an approach breaks a rule"))
    )


def reject_bad_objects(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split every current document object by object.

    Returns ``(rejects, rows)``. ``rejects`` has one row per rejected unit
    (run_date, segment, date_key, neo_id, reason): a document that is not JSON
    or whose near_earth_objects is null, a date key mapped to null, or an object
    breaking a rule itself or through any approach. ``rows`` are the
    observation rows of every other object, as ``flatten_feed`` gives them.
    """
    parsed = D.with_parsed(D.current_documents(fetches))
    keep = ["run_date", "segment"]
    null_str = F.lit(None).cast("string")

    doc = F.col("doc")
    doc_reason = (
        F.when(doc.isNull(), F.lit("invalid_json"))
        .when(J.is_null(J.field(doc, "near_earth_objects")), F.lit("near_earth_objects is null"))
    )
    doc_rejects = parsed.select(
        *keep, F.explode(F.when(doc_reason.isNotNull(), F.array(doc_reason))).alias("reason")
    ).select(*keep, null_str.alias("date_key"), null_str.alias("neo_id"), "reason")

    lists = parsed.select(*keep, F.explode(D.date_map(doc)).alias("date_key", "date_list"))
    list_rejects = lists.where(J.is_null(F.col("date_list"))).select(
        *keep, "date_key", null_str.alias("neo_id"), F.lit("date list is null").alias("reason")
    )

    objects = lists.select(*keep, "date_key", F.explode(D.objects_of(F.col("date_list"))).alias("obj"))
    judged = objects.withColumn("reason", reject_reason_of_object(F.col("obj")))
    object_rejects = judged.where(F.col("reason").isNotNull()).select(
        *keep, "date_key", object_fields(F.col("obj"))["neo_id"].alias("neo_id"), "reason"
    )
    rejects = doc_rejects.unionByName(list_rejects).unionByName(object_rejects)
    rows = approach_rows(judged.where(F.col("reason").isNull()).drop("reason"), keep).select(*FLAT_COLUMNS)
    return rejects, rows


def documents_and_rows(judged: DataFrame, keep: list[str]) -> DataFrame:
    """Each document's verdict and, for valid documents, their observation rows, in one pass.

    Outer generators keep one row for every document (and every object without
    approaches), so a single read of the parsed documents gives both the
    per-document status and the flattened rows. ``is_row`` marks real
    (object, approach) rows. Columns: ``keep``, verdict, date_key, is_row and
    the 16 observation values.
    """
    ok = F.col("verdict") == D.OK
    lists = judged.select(
        *keep, "verdict", F.explode_outer(F.when(ok, D.date_map(F.col("doc")))).alias("date_key", "date_list")
    )
    objects = lists.select(
        *keep, "verdict", "date_key", F.explode_outer(D.objects_of(F.col("date_list"))).alias("obj")
    )
    appr = objects.select(
        *keep, "verdict", "date_key", "obj", F.explode_outer(D.approaches(F.col("obj"))).alias("appr")
    )
    cols = {**object_fields(F.col("obj")), **approach_fields(F.col("appr"))}
    values = [cols[c].alias(c) for c in FLAT_COLUMNS if c in cols]
    return appr.select(*keep, "verdict", "date_key", F.col("appr").isNotNull().alias("is_row"), *values)


def rows_with_findings(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """The approaches of all parsed documents, each with what it says of its document, in one pass.

    ``finding`` is the verdict that a row alone would give: a broken rule in it, an approach, or
    nothing to load. ``document_verdicts`` combines them, so no document is searched for broken
    rules before it is flattened. Every document has a row. Columns: ``keep``, finding, is_row
    and the 16 observation values.
    """
    doc, listed, obj, appr = (F.col(c) for c in ("doc", "listed", "obj", "appr"))
    lists = (
        parsed.select(*keep, doc.isNull().alias("unparsed"), J.field(doc, "near_earth_objects").alias("listed"))
        .withColumn("broken", J.is_null(listed))
        .select(*keep, "unparsed", "broken", F.explode_outer(J.as_map(listed)).alias("date_key", "date_list"))
        .withColumn("broken", F.col("broken") | J.is_null(F.col("date_list")))
    )
    objects = lists.select(*keep, "unparsed", "broken", F.explode_outer(D.objects_of(F.col("date_list"))).alias("obj"))
    # Fields of the object come first, so that the object itself is not copied for every approach.
    fields = objects.select(
        *keep, "unparsed", (F.col("broken") | F.coalesce(D.object_breaks_rule(obj), F.lit(False))).alias("broken"),
        *[c.alias(name) for name, c in object_fields(obj).items()], D.approaches(obj).alias("approaches"))
    rows = fields.select(*[c for c in fields.columns if c != "approaches"], F.explode_outer("approaches").alias("appr"))
    broken = F.col("broken") | F.coalesce(D.approach_breaks_rule(appr), F.lit(False))
    finding = (F.when(F.col("unparsed"), D.INVALID_JSON).when(broken, D.FAILED)
               .when(appr.isNotNull(), D.OK).otherwise(D.EMPTY))
    values = {**{name: F.col(name) for name in object_fields(obj)}, **approach_fields(appr)}
    return rows.select(*keep, finding.alias("finding"), appr.isNotNull().alias("is_row"),
                       *[values[c].alias(c) for c in FLAT_COLUMNS if c in values])


def document_verdicts(found: DataFrame, keep: list[str]) -> DataFrame:
    """The verdict of each document from the findings of its rows: ``keep``, verdict."""
    def any_is(verdict: str) -> Column:
        return F.bool_or(F.col("finding") == verdict)

    verdict = F.lit(D.EMPTY)
    for v in (D.OK, D.FAILED, D.INVALID_JSON):
        verdict = F.when(any_is(v), v).otherwise(verdict)
    return found.groupBy(*keep).agg(verdict.alias("verdict"))
