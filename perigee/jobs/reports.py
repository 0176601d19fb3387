"""Reporting jobs over the observation table: summaries, profiles, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perigee.jobs.common import (
    FIRST_RUN_DATE_SQL,
    LAST_RUN_DATE_SQL,
    observation_store,
    prepare,
    run_span,
)
from perigee.functions.json_fields import STRIP_PATTERN
from perigee.operators import objects, summary
from perigee.plans import layout, refresh
from perigee.plans.workspace import new_folder
from perigee.sources import tables

OBSERVATION_COLUMN_LIST = ", ".join(tables.OBSERVATION_COLUMNS)

DAILY_METRICS_SQL_BODY = """
       count(*) AS total_observations,
       {unique} AS unique_neos,
       count(*) FILTER (WHERE is_potentially_hazardous) AS hazardous_count,
       count(*) FILTER (WHERE NOT is_potentially_hazardous) AS non_hazardous_count,
       count(*) FILTER (WHERE is_sentry_object) AS sentry_count,
       count(*) FILTER (WHERE NOT is_sentry_object) AS non_sentry_count,
       min(miss_distance_km) AS closest_approach_km,
       max(miss_distance_km) AS farthest_approach_km,
       avg(miss_distance_km) AS avg_miss_distance_km,
       sum(miss_distance_km) AS total_miss_distance_km,
       min(miss_distance_lunar) AS closest_approach_lunar,
       max(miss_distance_lunar) AS farthest_approach_lunar,
       avg(miss_distance_lunar) AS avg_miss_distance_lunar,
       min(estimated_diameter_min_meters) AS smallest_neo_min_m,
       max(estimated_diameter_max_meters) AS largest_neo_max_m,
       avg(estimated_diameter_max_meters) AS avg_diameter_m,
       avg(estimated_diameter_min_meters) AS avg_diameter_min_m,
       min(relative_velocity_kmh) AS slowest_velocity_kmh,
       max(relative_velocity_kmh) AS fastest_velocity_kmh,
       avg(relative_velocity_kmh) AS avg_velocity_kmh,
       count(*) FILTER (WHERE orbiting_body = 'Earth') AS orbiting_earth_count,
       count(*) FILTER (WHERE orbiting_body = 'Mars') AS orbiting_mars_count
"""


def daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 daily metrics, with an approximate (HLL) distinct-object count."""
    prepare(spark)
    return summary.daily_summary(tables.observations(spark, data_dir))


DAILY_SUMMARY_SQL = (
    "SELECT observation_date,"
    + DAILY_METRICS_SQL_BODY.format(unique="count(DISTINCT neo_id)")
    + "FROM neo_observations GROUP BY observation_date"
)


def daily_summary_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary with an exact distinct-object count."""
    prepare(spark)
    return summary.daily_summary_exact(tables.observations(spark, data_dir))


DAILY_SUMMARY_EXACT_SQL = DAILY_SUMMARY_SQL


def load_verification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verification row for the feed's latest run date."""
    prepare(spark)
    day = run_span(spark, data_dir).last
    store = observation_store(spark, data_dir)
    return summary.load_verification(layout.bounded_scan(spark, store, day, day), day)


LOAD_VERIFICATION_SQL = f"""
SELECT CAST({LAST_RUN_DATE_SQL} AS DATE) AS execution_date,
       count(*) AS record_count,
       count(DISTINCT neo_id) AS unique_neos,
       min(miss_distance_km) AS closest_approach_km,
       CAST(sum(CASE WHEN is_potentially_hazardous THEN 1 ELSE 0 END) AS BIGINT) AS hazardous_count
FROM neo_observations WHERE observation_date = {LAST_RUN_DATE_SQL}
"""


def trailing_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volumes for the week up to the feed's latest run date, newest first."""
    prepare(spark)
    as_of = run_span(spark, data_dir).last
    return summary.trailing_volume(tables.observations(spark, data_dir), as_of=as_of, days=7)


TRAILING_VOLUME_SQL = f"""
SELECT observation_date, count(*) AS record_count, count(DISTINCT neo_id) AS unique_neos,
       count(*) FILTER (WHERE is_potentially_hazardous) AS hazardous_count
FROM neo_observations
WHERE observation_date >= CAST({LAST_RUN_DATE_SQL} - INTERVAL 7 DAY AS DATE)
GROUP BY observation_date ORDER BY observation_date DESC
"""


def range_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard row over the feed's run span."""
    prepare(spark)
    span = run_span(spark, data_dir)
    store = observation_store(spark, data_dir)
    return summary.range_summary(layout.bounded_scan(spark, store, span.first, span.last), span.first, span.last)


RANGE_SUMMARY_SQL = f"""
SELECT CAST({FIRST_RUN_DATE_SQL} AS DATE) AS start_date, CAST({LAST_RUN_DATE_SQL} AS DATE) AS end_date,
       count(*) AS total_observations, count(DISTINCT neo_id) AS unique_neos,
       count(*) FILTER (WHERE is_potentially_hazardous) AS hazardous_count,
       count(*) FILTER (WHERE is_sentry_object) AS sentry_count,
       min(miss_distance_km) AS closest_approach_km,
       max(relative_velocity_kmh) AS fastest_velocity_kmh,
       count(DISTINCT observation_date) AS days_with_data
FROM neo_observations
WHERE observation_date BETWEEN {FIRST_RUN_DATE_SQL} AND {LAST_RUN_DATE_SQL}
"""


def weekly_unique_neos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly distinct objects merged from the daily sketches stored with the summary."""
    prepare(spark)
    store = observation_store(spark, data_dir)
    path = new_folder(spark, "daily-summary")
    refresh.build_summary(spark, store, path)
    return summary.weekly_unique_neos(refresh.read_summary(spark, path, with_sketch=True))


WEEKLY_UNIQUE_NEOS_SQL = """
SELECT CAST(date_trunc('week', observation_date) AS DATE) AS week_start,
       count(*) AS total_observations, count(DISTINCT neo_id) AS unique_neos
FROM neo_observations WHERE observation_date IS NOT NULL
GROUP BY 1
"""


def orbiting_body_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approaches per day and orbiting body, every body kept as written."""
    prepare(spark)
    return summary.orbiting_body_counts(tables.observations(spark, data_dir))


ORBITING_BODY_COUNTS_SQL = """
SELECT observation_date, orbiting_body, count(*) AS n FROM neo_observations
GROUP BY observation_date, orbiting_body
"""


def object_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-object visits, dates, closest pass, top speed and hazard flag."""
    prepare(spark)
    return objects.object_profile(tables.observations(spark, data_dir))


OBJECT_PROFILE_SQL = """
SELECT neo_id, count(*) AS n_rows, count(DISTINCT observation_date) AS n_dates,
       min(observation_date) AS first_date, max(observation_date) AS last_date,
       min(miss_distance_km) AS closest_km,
       max(relative_velocity_kmh) FILTER (WHERE NOT isnan(relative_velocity_kmh)) AS fastest_kmh,
       bool_or(is_potentially_hazardous) AS ever_hazardous
FROM neo_observations WHERE neo_id IS NOT NULL GROUP BY neo_id
"""


def attribute_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose name, magnitude, size or flags differ between rows."""
    prepare(spark)
    return objects.attribute_drift(tables.observations(spark, data_dir))


ATTRIBUTE_DRIFT_SQL = " UNION ALL ".join(
    f"""SELECT neo_id, '{a}' AS attribute, count(DISTINCT {a}) AS n_values FROM neo_observations
        WHERE neo_id IS NOT NULL GROUP BY neo_id HAVING count(DISTINCT {a}) > 1"""
    for a in objects.DRIFT_ATTRIBUTES
)


def hazard_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazardous approaches of the feed's latest run date, reading only that day."""
    prepare(spark)
    day = run_span(spark, data_dir).last
    return layout.hazard_lookup(spark, observation_store(spark, data_dir), day)


HAZARDOUS_APPROACHES_OF_DAY_SQL = f"""
SELECT {OBSERVATION_COLUMN_LIST} FROM neo_observations
WHERE observation_date = {LAST_RUN_DATE_SQL} AND is_potentially_hazardous
"""


def bounded_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feed's run span, read through the mandatory date range."""
    prepare(spark)
    span = run_span(spark, data_dir)
    return layout.bounded_scan(spark, observation_store(spark, data_dir), span.first, span.last)


ROWS_IN_RUN_SPAN_SQL = f"""
SELECT {OBSERVATION_COLUMN_LIST} FROM neo_observations
WHERE observation_date BETWEEN {FIRST_RUN_DATE_SQL} AND {LAST_RUN_DATE_SQL}
"""


ALL_OBSERVATIONS_SQL = f"SELECT {OBSERVATION_COLUMN_LIST} FROM neo_observations"


def object_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest known name, magnitude, size and flags of every object."""
    prepare(spark)
    return objects.object_catalog(tables.observations(spark, data_dir))


def _latest_known(column: str, value: str, known: str) -> str:
    return f"max(CASE WHEN {known} THEN {{'at': ingestion_timestamp, 'v': {value}}} END).v AS {column}"


OBJECT_CATALOG_SQL = f"""
WITH cleaned AS (
  SELECT * REPLACE (regexp_replace(name, '{STRIP_PATTERN}', '', 'g') AS name) FROM neo_observations WHERE neo_id IS NOT NULL)
SELECT neo_id, {_latest_known("name", "name", "name <> ''")},
       {", ".join(_latest_known(c, c, f"NOT isnan({c}) AND {c} <> 0") for c in (
           "absolute_magnitude_h", "estimated_diameter_min_meters", "estimated_diameter_max_meters"))},
       {", ".join(_latest_known(c, c, f"{c} IS NOT NULL") for c in ("is_potentially_hazardous", "is_sentry_object"))},
       {_latest_known("nasa_jpl_url", "nasa_jpl_url", "nasa_jpl_url <> ''")}, max(ingestion_timestamp) AS last_loaded
FROM cleaned GROUP BY neo_id
"""


def object_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated versions of what was known of every object."""
    prepare(spark)
    return objects.object_history(tables.observations(spark, data_dir))


KNOWN_VALUES = {
    "name": "name <> ''",
    **{c: f"NOT isnan({c}) AND {c} <> 0" for c in (
        "absolute_magnitude_h", "estimated_diameter_min_meters", "estimated_diameter_max_meters")},
    "is_potentially_hazardous": "true", "is_sentry_object": "true", "nasa_jpl_url": "nasa_jpl_url <> ''",
}

OBJECT_HISTORY_SQL = f"""
WITH cleaned AS (
  SELECT * REPLACE (regexp_replace(name, '{STRIP_PATTERN}', '', 'g') AS name) FROM neo_observations WHERE neo_id IS NOT NULL),
loads AS (
  SELECT neo_id, ingestion_timestamp AS valid_from,
         {", ".join(f"max({c}) FILTER (WHERE {known}) AS {c}" for c, known in KNOWN_VALUES.items())}
  FROM cleaned GROUP BY ALL),
records AS (
  SELECT neo_id, valid_from, {{{", ".join(f"'{c}': last_value({c} IGNORE NULLS) OVER w" for c in KNOWN_VALUES)}}} AS record
  FROM loads WINDOW w AS (PARTITION BY neo_id ORDER BY valid_from)),
versions AS (
  SELECT * FROM records
  QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY neo_id ORDER BY valid_from))
SELECT neo_id, valid_from, lead(valid_from) OVER (PARTITION BY neo_id ORDER BY valid_from) AS valid_to,
       {", ".join(f"record.{c}" for c in KNOWN_VALUES)}
FROM versions
"""


def hazard_watchlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects newly flagged hazardous, or whose flag changed, in every load."""
    prepare(spark)
    return objects.hazard_watchlist(tables.observations(spark, data_dir))


HAZARD_WATCHLIST_SQL = """
WITH loads AS (
  SELECT neo_id, CAST(ingestion_timestamp AS DATE) AS load_date, bool_or(is_potentially_hazardous) AS flag
  FROM neo_observations WHERE neo_id IS NOT NULL AND is_potentially_hazardous IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT *, lag(flag) OVER w AS previous, lag(load_date) OVER w AS previous_load_date
  FROM loads WINDOW w AS (PARTITION BY neo_id ORDER BY load_date))
SELECT load_date, neo_id, CASE WHEN previous IS NULL THEN 'new' WHEN flag THEN 'flagged' ELSE 'cleared' END AS change, previous_load_date
FROM compared WHERE flag IS DISTINCT FROM coalesce(previous, false)
"""


def closest_approaches_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten closest approaches of every week."""
    prepare(spark)
    return summary.closest_approaches_weekly(tables.observations(spark, data_dir))


CLOSEST_APPROACHES_WEEKLY_SQL = """
SELECT CAST(date_trunc('week', observation_date) AS DATE) AS week_start,
       row_number() OVER (PARTITION BY date_trunc('week', observation_date) ORDER BY miss_distance_km, observation_date, neo_id) AS rank,
       neo_id, observation_date, miss_distance_km
FROM (SELECT DISTINCT neo_id, observation_date, miss_distance_km FROM neo_observations
      WHERE neo_id IS NOT NULL AND observation_date IS NOT NULL AND isfinite(miss_distance_km) AND miss_distance_km > 0)
QUALIFY rank <= 10
"""


def late_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded more than a week after their approach date."""
    prepare(spark)
    return summary.late_loads(tables.observations(spark, data_dir))


LATE_LOADS_SQL = f"""
SELECT {OBSERVATION_COLUMN_LIST}, date_diff('day', observation_date, CAST(ingestion_timestamp AS DATE)) AS delay_days
FROM neo_observations WHERE delay_days > {summary.TRAILING_DAYS}
"""
