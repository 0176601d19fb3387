"""Alerts for run dates whose fetching or loading keeps failing: one per series of failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perigee.functions import json_fields as J
from perigee.operators import documents as D
from perigee.operators import runs
from perigee.plans.sizing import spread

ATTEMPT_COLUMNS = ["run_date", "segment", "at", "id", "outcome", "failed"]


def fetch_attempts(fetches: DataFrame) -> DataFrame:
    """Every fetch once, with its verdict as the outcome."""
    once = spread(D.one_copy_each(fetches), fetches, "doc_id")
    document = F.when(F.col("http_status") == 200, J.parse_document(F.col("body")))
    judged = once.withColumn("doc", document).select(
        *D.DOCUMENT_KEY, F.col("fetched_at").alias("at"), F.col("doc_id").alias("id"),
        D.verdict(F.col("http_status"), F.col("doc")).alias("outcome"))
    return judged.withColumn("failed", F.col("outcome").isin(D.HTTP_ERROR, *D.BLOCKING_VERDICTS))


def load_attempts(ledger: DataFrame) -> DataFrame:
    """Every finished load attempt once; attempts still running or without a state say nothing."""
    return (
        runs.distinct_attempts(ledger)
        .where(F.col("state").isin("success", *runs.FAILED_STATES))
        .select(*D.DOCUMENT_KEY, F.col("started_at").alias("at"), F.col("run_id").alias("id"),
                F.col("state").alias("outcome"), (F.col("state") != "success").alias("failed"))
    )


def failure_series(attempts: DataFrame, kind: str) -> DataFrame:
    """One alert per longest series of failures of a run date and segment without a success between.

    Attempts are ordered by time, then id. An alert opens with the first failure and is resolved by
    the first success after the series; ``resolved_at`` is NULL while none has come.

    Columns: kind, first_id, run_date, segment, opened_at, resolved_at, failures, last_reason.
    """
    earlier = Window.partitionBy(*D.DOCUMENT_KEY).orderBy("at", "id").rowsBetween(Window.unboundedPreceding, -1)
    # A success ends the series it follows, so it carries the same number as the failures before it.
    numbered = attempts.select(*ATTEMPT_COLUMNS, F.count_if(~F.col("failed")).over(earlier).alias("series"))

    def failure(*values: str) -> Column:
        return F.when(F.col("failed"), F.struct(*values))

    return (
        numbered.groupBy(*D.DOCUMENT_KEY, "series")
        .agg(
            F.min(failure("at", "id")).alias("first"),
            F.max(failure("at", "id", "outcome")).alias("last"),
            F.min(F.when(~F.col("failed"), F.col("at"))).alias("resolved_at"),
            F.count_if("failed").alias("failures"),
        )
        .where("failures > 0")
        .select(F.lit(kind).alias("kind"), F.col("first.id").alias("first_id"), *D.DOCUMENT_KEY,
                F.col("first.at").alias("opened_at"), "resolved_at", "failures",
                F.col("last.outcome").alias("last_reason"))
    )


def failure_alerts(fetches: DataFrame, ledger: DataFrame) -> DataFrame:
    """The alerts of both kinds of attempt: 'fetch' and 'load'."""
    return failure_series(fetch_attempts(fetches), "fetch").unionByName(failure_series(load_attempts(ledger), "load"))
