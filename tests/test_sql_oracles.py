"""Jobs whose result SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from row_compare import bag
from perigee.jobs import ledger, quality, reports, tables

PAIRS = {
    "required": (quality.check_required_job, quality.ROWS_MISSING_REQUIRED_FIELDS_SQL),
    "non_negative": (quality.check_non_negative_job, quality.ROWS_WITH_NEGATIVE_MEASURES_SQL),
    "diameter_order": (quality.check_diameter_order_job, quality.ROWS_WITH_INVERTED_DIAMETERS_SQL),
    "non_finite": (quality.check_non_finite_job, quality.ROWS_WITH_NON_FINITE_MEASURES_SQL),
    "duplicates": (quality.check_duplicates_job, quality.DUPLICATE_OBJECT_DAYS_SQL),
    "loaded": (quality.check_loaded_job, quality.DAYS_WITHOUT_ROWS_SQL),
    "report": (quality.check_report_job, quality.CHECK_REPORT_SQL),
    "daily_summary_exact": (reports.daily_summary_exact_job, reports.DAILY_SUMMARY_EXACT_SQL),
    "load_verification": (reports.load_verification_job, reports.LOAD_VERIFICATION_SQL),
    "trailing_volume": (reports.trailing_volume_job, reports.TRAILING_VOLUME_SQL),
    "range_summary": (reports.range_summary_job, reports.RANGE_SUMMARY_SQL),
    "orbiting_body_counts": (reports.orbiting_body_counts_job, reports.ORBITING_BODY_COUNTS_SQL),
    "object_profile": (reports.object_profile_job, reports.OBJECT_PROFILE_SQL),
    "attribute_drift": (reports.attribute_drift_job, reports.ATTRIBUTE_DRIFT_SQL),
    "object_catalog": (reports.object_catalog_job, reports.OBJECT_CATALOG_SQL),
    "object_history": (reports.object_history_job, reports.OBJECT_HISTORY_SQL),
    "hazard_watchlist": (reports.hazard_watchlist_job, reports.HAZARD_WATCHLIST_SQL),
    "closest_approaches_weekly": (reports.closest_approaches_weekly_job, reports.CLOSEST_APPROACHES_WEEKLY_SQL),
    "late_loads": (reports.late_loads_job, reports.LATE_LOADS_SQL),
    "hazard_lookup": (reports.hazard_lookup_job, reports.HAZARDOUS_APPROACHES_OF_DAY_SQL),
    "bounded_scan": (reports.bounded_scan_job, reports.ROWS_IN_RUN_SPAN_SQL),
    "clustered_write": (tables.clustered_write_job, reports.ALL_OBSERVATIONS_SQL),
    "dedupe_reruns": (tables.dedupe_reruns_job, tables.DEDUPED_OBSERVATIONS_SQL),
    "pending_runs": (ledger.pending_runs_job, ledger.PENDING_RUNS_SQL),
    "run_attempt_report": (ledger.run_attempt_report_job, ledger.RUN_ATTEMPT_REPORT_SQL),
    "stale_loads": (ledger.stale_loads_job, ledger.STALE_LOADS_SQL),
}


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ["feed_documents", "neo_observations", "load_runs", "table_fields"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, root, folder, name):
    job, sql = PAIRS[name]
    path = f"{root}/{folder}"
    got = job(spark, path).collect()
    expected = duck(path).execute(sql).fetchall()
    assert bag(tuple(r) for r in got) == bag(expected)


def test_approximate_summary_within_two_percent(spark, root):
    path = f"{root}/sf0.01"
    approx = {r.observation_date: r for r in reports.daily_summary_job(spark, path).collect()}
    exact = {r.observation_date: r for r in reports.daily_summary_exact_job(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for day, row in exact.items():
        assert abs(approx[day].unique_neos - row.unique_neos) <= 0.02 * row.unique_neos
        assert approx[day].total_observations == row.total_observations


def test_weekly_sketches_within_two_percent(spark, root):
    path = f"{root}/sf0.01"
    got = {r.week_start: r for r in reports.weekly_unique_neos_job(spark, path).collect()}
    expected = {r[0]: r for r in duck(path).execute(reports.WEEKLY_UNIQUE_NEOS_SQL).fetchall()}
    assert got.keys() == expected.keys()
    for week, row in expected.items():
        assert got[week].total_observations == row[1]
        assert abs(got[week].unique_neos - row[2]) <= 0.02 * row[2]
