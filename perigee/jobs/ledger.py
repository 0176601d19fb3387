"""Jobs over the load ledger: resuming catch-up, watching retries, finding stale loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perigee.jobs.common import prepare
from perigee.operators import failures, runs
from perigee.sources import tables


def pending_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dates and segments whose latest load attempt did not succeed."""
    prepare(spark)
    return runs.pending_runs(tables.load_runs(spark, data_dir))


PENDING_RUNS_SQL = """
WITH a AS (SELECT DISTINCT * FROM load_runs),
r AS (SELECT *, row_number() OVER (PARTITION BY run_date, segment ORDER BY started_at DESC, run_id DESC) AS rn,
             count(*) OVER (PARTITION BY run_date, segment) AS attempts
      FROM a)
SELECT run_date, segment, state AS last_state, attempts, started_at AS last_started_at
FROM r WHERE rn = 1 AND (state IS NULL OR state <> 'success')
"""


def run_attempt_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: attempts, failures, segments, segments done, busy time."""
    prepare(spark)
    return runs.run_attempt_report(tables.load_runs(spark, data_dir))


RUN_ATTEMPT_REPORT_SQL = """
WITH a AS (SELECT DISTINCT * FROM load_runs),
l AS (SELECT run_date, state,
             row_number() OVER (PARTITION BY run_date, segment ORDER BY started_at DESC, run_id DESC) AS rn
      FROM a),
ok AS (SELECT run_date, count(*) FILTER (WHERE rn = 1 AND state = 'success') AS segments_ok FROM l GROUP BY run_date)
SELECT a.run_date, count(*) AS attempts,
       count(*) FILTER (WHERE state IN ('failed', 'killed', 'up_for_retry')) AS failed_attempts,
       count(DISTINCT segment) AS segments,
       any_value(ok.segments_ok) AS segments_ok,
       sum((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS busy_seconds,
       max(ended_at) AS last_ended_at
FROM a JOIN ok ON a.run_date = ok.run_date
GROUP BY a.run_date
"""


def stale_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dates and segments whose current document differs from the last one loaded."""
    prepare(spark)
    return runs.stale_loads(tables.feed_documents(spark, data_dir), tables.load_runs(spark, data_dir))


STALE_LOADS_SQL = """
WITH cur AS (
  SELECT run_date, segment, doc_id FROM (
    SELECT DISTINCT doc_id, run_date, segment, fetched_at FROM feed_documents WHERE http_status = 200)
  QUALIFY row_number() OVER (PARTITION BY run_date, segment ORDER BY fetched_at DESC, doc_id DESC) = 1),
ok AS (
  SELECT run_date, segment, doc_id FROM (SELECT DISTINCT * FROM load_runs WHERE state = 'success')
  QUALIFY row_number() OVER (PARTITION BY run_date, segment ORDER BY started_at DESC, run_id DESC) = 1)
SELECT c.run_date, c.segment, c.doc_id AS current_doc_id, o.doc_id AS loaded_doc_id,
       CASE WHEN o.run_date IS NULL THEN 'never_loaded' ELSE 'refetched' END AS reason
FROM cur c LEFT JOIN ok o ON c.run_date = o.run_date AND c.segment = o.segment
WHERE o.run_date IS NULL OR o.doc_id IS NULL OR o.doc_id <> c.doc_id
"""


def failure_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for every series of failed fetches or loads of a run date, with its end."""
    prepare(spark)
    return failures.failure_alerts(tables.feed_documents(spark, data_dir), tables.load_runs(spark, data_dir))
