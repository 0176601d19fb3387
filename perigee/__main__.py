"""Run one job or the daily load from the command line.

    python -m perigee <job> <data_dir> [--out PATH] [--show N] [--cores N]
    python -m perigee load <data_dir> --into ROOT --date YYYY-MM-DD [--until YYYY-MM-DD]

``data_dir`` holds the input tables (feed_documents.parquet,
neo_observations.parquet, load_runs.parquet, table_fields.parquet). The
result is written as Parquet to ``--out`` when given, otherwise the first
``--show`` rows are printed. ``python -m perigee --list`` names the jobs.

``load`` runs the daily load for the given dates on the lasting tables under
``ROOT``, which the first run creates. It ends with exit code 1 if a day failed
or has no document. Under ``spark-submit`` all jobs use its session.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from perigee.jobs import feed, ledger, loads, models, quality, reports, tables
from perigee.plans.ingest import load_days
from perigee.session import job_session
from perigee.sources.tables import feed_documents

JOBS = {
    "raw_landing": feed.raw_landing_job,
    "raw_roundtrip": feed.raw_roundtrip_job,
    "feed_extract": feed.feed_extract_job,
    "document_validation": feed.document_validation_job,
    "feed_census": feed.feed_census_job,
    "census_mismatch": feed.census_mismatch_job,
    "flatten_feed": feed.flatten_feed_job,
    "skipped_objects": feed.skipped_objects_job,
    "off_day_approaches": feed.off_day_approaches_job,
    "reject_bad_objects": feed.reject_bad_objects_job,
    "missing_documents": feed.missing_documents_job,
    "feed_field_profile": feed.feed_field_profile_job,
    "refetch_changes": feed.refetch_changes_job,
    "daily_ingest": loads.daily_ingest_job,
    "summary_refresh": loads.summary_refresh_job,
    "backfill_range": loads.backfill_range_job,
    "day_by_day_replay": loads.day_by_day_replay_job,
    "scheduled_daily_load": loads.scheduled_daily_load_job,
    "rebuild_from_raw": loads.rebuild_from_raw_job,
    "reload_refetched_days": loads.reload_refetched_days_job,
    "raw_table_audit": loads.raw_table_audit_job,
    "create_partitioned_table": tables.create_partitioned_table_job,
    "clustered_write": tables.clustered_write_job,
    "layout_repair": tables.layout_repair_job,
    "dedupe_reruns": tables.dedupe_reruns_job,
    "check_required": quality.check_required_job,
    "check_non_negative": quality.check_non_negative_job,
    "check_diameter_order": quality.check_diameter_order_job,
    "check_duplicates": quality.check_duplicates_job,
    "check_loaded": quality.check_loaded_job,
    "check_non_finite": quality.check_non_finite_job,
    "check_report": quality.check_report_job,
    "daily_summary": reports.daily_summary_job,
    "daily_summary_exact": reports.daily_summary_exact_job,
    "load_verification": reports.load_verification_job,
    "trailing_volume": reports.trailing_volume_job,
    "range_summary": reports.range_summary_job,
    "weekly_unique_neos": reports.weekly_unique_neos_job,
    "orbiting_body_counts": reports.orbiting_body_counts_job,
    "object_profile": reports.object_profile_job,
    "attribute_drift": reports.attribute_drift_job,
    "object_catalog": reports.object_catalog_job,
    "hazard_watchlist": reports.hazard_watchlist_job,
    "closest_approaches_weekly": reports.closest_approaches_weekly_job,
    "late_loads": reports.late_loads_job,
    "hazard_lookup": reports.hazard_lookup_job,
    "bounded_scan": reports.bounded_scan_job,
    "hazard_classifier": models.hazard_classifier_job,
    "volume_anomaly_days": models.volume_anomaly_days_job,
    "pending_runs": ledger.pending_runs_job,
    "run_attempt_report": ledger.run_attempt_report_job,
    "stale_loads": ledger.stale_loads_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m perigee", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--into", metavar="ROOT")
    parser.add_argument("--date", type=dt.date.fromisoformat)
    parser.add_argument("--until", type=dt.date.fromisoformat)
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in {*JOBS, "load"} or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    if args.job == "load" and not (args.into and args.date and args.date <= (args.until or args.date)):
        parser.error("load needs --into and --date, and --until no earlier than --date")
    started_here = SparkSession.getActiveSession() is None
    spark = job_session(args.cores)
    try:
        if args.job == "load":
            days = [args.date + dt.timedelta(days=i) for i in range(((args.until or args.date) - args.date).days + 1)]
            results = load_days(spark, feed_documents(spark, args.data_dir), args.into.rstrip("/"), days)
            for day, result in results.items():
                print(day, result)
            return int(any(result in ("failed", "no document") for result in results.values()))
        result = JOBS[args.job](spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=60)
        return 0
    finally:
        if started_here:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
