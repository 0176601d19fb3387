"""Counts over the structure of current feed documents.

Each document's counts come from one projection over its parsed VARIANT
(``size`` and ``aggregate`` over the date map), so a census costs one scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.functions import json_fields as J
from perigee.operators import documents as D


def declared_count():
    """element_count as declared: 0 when absent, NULL when it is not a JSON number with a whole value."""
    value = J.field(F.col("doc"), "element_count")
    number = F.try_variant_get(value, "$", "double")
    whole = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") & (number % 1 == 0)
    return F.when(value.isNull(), F.lit(0).cast("bigint")).when(whole, F.try_variant_get(value, "$", "bigint"))


def census_of(parsed: DataFrame) -> DataFrame:
    """Census rows of parsed documents; those whose ``doc`` is NULL give no row."""
    neo = J.field(F.col("doc"), "near_earth_objects")
    dates = D.date_map(F.col("doc"))
    n_keys = (
        F.when(neo.isNull(), F.lit(0).cast("bigint"))
        .when(J.is_null(neo), F.lit(None).cast("bigint"))
        .otherwise(F.size(dates).cast("bigint"))
    )
    # NULL entry for documents without date keys, so they still give one row;
    # documents that do not parse give none.
    entries = F.when(F.coalesce(F.size(dates), F.lit(0)) > 0, F.map_entries(dates)).otherwise(
        F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    )
    entries = F.when(F.col("doc").isNotNull(), entries)
    per_doc = parsed.select(
        "run_date", "segment",
        n_keys.alias("n_date_keys"),
        declared_count().alias("element_count"),
        F.explode(entries).alias("e"),
    )
    return per_doc.select(
        "run_date", "segment",
        F.col("e.key").alias("date_key"),
        "n_date_keys", "element_count",
        F.size(J.as_list(F.col("e.value"))).cast("bigint").alias("n_objects"),
    )


def feed_census(fetches: DataFrame) -> DataFrame:
    """Date keys, declared element count and listed objects of every current document.

    One row per (run_date, segment, date_key); a document with no date keys
    gives one row with date_key NULL.
    """
    return census_of(D.with_parsed(D.current_documents(fetches)))


def listed_objects_total():
    lists = F.map_values(F.coalesce(D.date_map(F.col("doc")), F.create_map().cast("map<string,variant>")))
    return F.aggregate(lists, F.lit(0).cast("bigint"),
                       lambda acc, lst: acc + F.coalesce(F.size(J.as_list(lst)), F.lit(0)).cast("bigint"))


def census_mismatch(fetches: DataFrame) -> DataFrame:
    """Current ok or empty documents whose declared element count is not the listed count."""
    judged = D.with_verdicts(D.current_documents(fetches))
    # The verdict test sits in the generator so that it is not pushed below the parse.
    counts = F.struct(declared_count().alias("element_count"), listed_objects_total().alias("n_objects"))
    rows = judged.select(
        "run_date", "segment", "doc_id",
        F.explode(F.when(F.col("verdict").isin(D.OK, D.EMPTY), F.array(counts))).alias("c"),
    ).select("run_date", "segment", "doc_id", "c.element_count", "c.n_objects")
    return rows.where(F.col("element_count").isNull() | (F.col("element_count") != F.col("n_objects")))


def missing_documents(fetches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(run_date, segment) of the range lacking a usable current document, with the reason."""
    # The expected grid: every day of the range for every segment seen.
    expected = (
        fetches.select("segment").distinct()
        .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date"), "segment")
    )
    in_range = fetches.where(F.col("run_date").between(F.lit(start), F.lit(end)))
    judged = D.with_verdicts(D.current_documents(in_range)).select(*D.DOCUMENT_KEY, "verdict")
    joined = expected.join(judged, D.DOCUMENT_KEY, "left")
    reason = F.when(F.col("verdict").isNull(), F.lit("no_document")).when(
        F.col("verdict").isin(*D.BLOCKING_VERDICTS), F.col("verdict")
    )
    return joined.select(*D.DOCUMENT_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())
