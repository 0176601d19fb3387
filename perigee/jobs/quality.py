"""Data-quality check jobs over the observation table.

Each job returns the violating rows (the check passes when there are none);
``check_report_job`` runs all five post-load checks and stores the report
with its run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.jobs.common import FIRST_RUN_DATE_SQL, LAST_RUN_DATE_SQL, prepare, run_span
from perigee.operators import checks
from perigee.plans.workspace import new_folder
from perigee.sources import tables

OBSERVATION_COLUMN_LIST = ", ".join(tables.OBSERVATION_COLUMNS)


def check_required_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing an object id, an approach date or a magnitude."""
    prepare(spark)
    return checks.check_required(tables.observations(spark, data_dir))


ROWS_MISSING_REQUIRED_FIELDS_SQL = f"""
SELECT {OBSERVATION_COLUMN_LIST} FROM neo_observations
WHERE neo_id IS NULL OR observation_date IS NULL OR absolute_magnitude_h IS NULL
"""


def check_non_negative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a negative diameter, velocity or distance."""
    prepare(spark)
    return checks.check_non_negative(tables.observations(spark, data_dir))


ROWS_WITH_NEGATIVE_MEASURES_SQL = f"""
SELECT {OBSERVATION_COLUMN_LIST} FROM neo_observations
WHERE coalesce(estimated_diameter_min_meters < 0 OR estimated_diameter_max_meters < 0
   OR relative_velocity_kmh < 0 OR miss_distance_km < 0
   OR miss_distance_astronomical < 0 OR miss_distance_lunar < 0, false)
"""


def check_diameter_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose minimum diameter estimate exceeds the maximum."""
    prepare(spark)
    return checks.check_diameter_order(tables.observations(spark, data_dir))


ROWS_WITH_INVERTED_DIAMETERS_SQL = f"""
SELECT {OBSERVATION_COLUMN_LIST} FROM neo_observations
WHERE estimated_diameter_min_meters > estimated_diameter_max_meters
"""


def check_non_finite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding NaN or infinite measurements."""
    prepare(spark)
    return checks.check_non_finite(tables.observations(spark, data_dir))


ROWS_WITH_NON_FINITE_MEASURES_SQL = f"""
SELECT {OBSERVATION_COLUMN_LIST} FROM neo_observations
WHERE coalesce(NOT isfinite(absolute_magnitude_h) OR NOT isfinite(estimated_diameter_min_meters)
   OR NOT isfinite(estimated_diameter_max_meters) OR NOT isfinite(relative_velocity_kmh)
   OR NOT isfinite(miss_distance_km) OR NOT isfinite(miss_distance_astronomical)
   OR NOT isfinite(miss_distance_lunar), false)
"""


def check_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects recorded more than once on one observation date."""
    prepare(spark)
    return checks.check_duplicates(tables.observations(spark, data_dir))


DUPLICATE_OBJECT_DAYS_SQL = """
SELECT neo_id, observation_date, count(*) AS n FROM neo_observations
GROUP BY neo_id, observation_date HAVING count(*) > 1
"""


def check_loaded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dates of the feed's span with no observation on that date."""
    prepare(spark)
    span = run_span(spark, data_dir)
    return checks.check_loaded(tables.observations(spark, data_dir), span.first, span.last)


DAYS_WITHOUT_ROWS_SQL = f"""
SELECT CAST(d AS DATE) AS missing_date
FROM generate_series(CAST({FIRST_RUN_DATE_SQL} AS TIMESTAMP), CAST({LAST_RUN_DATE_SQL} AS TIMESTAMP),
                     INTERVAL 1 DAY) AS t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT observation_date FROM neo_observations WHERE observation_date IS NOT NULL)
"""


def check_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five post-load checks for the feed's span; the report is stored by run date."""
    prepare(spark)
    span = run_span(spark, data_dir)
    report = checks.check_report(tables.observations(spark, data_dir), span.first, span.last)
    folder = new_folder(spark, "check-reports")
    (report.withColumn("run_date", F.lit(span.last))
     .write.mode("overwrite").partitionBy("run_date").parquet(folder))
    return spark.read.parquet(folder).select("check", "violations", "passed")


CHECK_REPORT_SQL = f"""
WITH r AS (
  SELECT count(*) FILTER (WHERE neo_id IS NULL OR observation_date IS NULL OR absolute_magnitude_h IS NULL) AS required_fields,
         count(*) FILTER (WHERE coalesce(estimated_diameter_min_meters < 0 OR estimated_diameter_max_meters < 0
             OR relative_velocity_kmh < 0 OR miss_distance_km < 0
             OR miss_distance_astronomical < 0 OR miss_distance_lunar < 0, false)) AS non_negative,
         count(*) FILTER (WHERE estimated_diameter_min_meters > estimated_diameter_max_meters) AS diameter_order
  FROM neo_observations),
d AS (SELECT count(*) AS n FROM ({DUPLICATE_OBJECT_DAYS_SQL})),
l AS (SELECT count(*) AS n FROM ({DAYS_WITHOUT_ROWS_SQL}))
SELECT 'required_fields' AS "check", CAST(required_fields AS BIGINT) AS violations, required_fields = 0 AS passed FROM r
UNION ALL SELECT 'non_negative', CAST(non_negative AS BIGINT), non_negative = 0 FROM r
UNION ALL SELECT 'diameter_order', CAST(diameter_order AS BIGINT), diameter_order = 0 FROM r
UNION ALL SELECT 'duplicates', CAST(n AS BIGINT), n = 0 FROM d
UNION ALL SELECT 'day_loaded', CAST(n AS BIGINT), n = 0 FROM l
"""
