"""Post-load data-quality checks on the observation table.

Each check returns its violating rows and passes when it returns none. The
report runs all five and gives one row per check. Checks that return rows are
plain filters (pushed into the Parquet scan); the duplicate check is one
aggregation with map-side partial counts, so a hot object does not concentrate
work in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ["neo_id", "observation_date", "absolute_magnitude_h"]
# Physical measurements that cannot be negative. Magnitude is logarithmic and
# may be negative, so it is opt-in.
NON_NEGATIVE_COLUMNS = [
    "estimated_diameter_min_meters",
    "estimated_diameter_max_meters",
    "relative_velocity_kmh",
    "miss_distance_km",
    "miss_distance_astronomical",
    "miss_distance_lunar",
]
FINITE_COLUMNS = [
    "absolute_magnitude_h",
    "estimated_diameter_min_meters",
    "estimated_diameter_max_meters",
    "relative_velocity_kmh",
    "miss_distance_km",
    "miss_distance_astronomical",
    "miss_distance_lunar",
]
DUPLICATE_KEYS = ["neo_id", "observation_date"]


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def missing_required(columns: list[str] = REQUIRED_COLUMNS) -> Column:
    return _any([F.col(c).isNull() for c in columns])


def negative_measure(columns: list[str] = NON_NEGATIVE_COLUMNS) -> Column:
    # NaN and NULL compare false (NULL) against 0; -0.0 < 0 is false.
    return F.coalesce(_any([F.col(c) < 0 for c in columns]), F.lit(False))


def diameters_out_of_order(low: str = "estimated_diameter_min_meters",
                           high: str = "estimated_diameter_max_meters") -> Column:
    # Spark orders NaN above every number and equal to itself.
    return F.coalesce(F.col(low) > F.col(high), F.lit(False))


def non_finite(columns: list[str] = FINITE_COLUMNS) -> Column:
    inf = float("inf")
    return F.coalesce(
        _any([F.isnan(c) | (F.col(c) == inf) | (F.col(c) == -inf) for c in columns]), F.lit(False)
    )


def check_required(obs: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows with NULL in any required column (all dates, NULL dates included)."""
    return obs.where(missing_required(columns))


def check_non_negative(obs: DataFrame, columns: list[str] = NON_NEGATIVE_COLUMNS) -> DataFrame:
    """Rows with a negative physical measurement."""
    return obs.where(negative_measure(columns))


def check_diameter_order(obs: DataFrame) -> DataFrame:
    """Rows whose minimum diameter estimate exceeds the maximum."""
    return obs.where(diameters_out_of_order())


def check_non_finite(obs: DataFrame, columns: list[str] = FINITE_COLUMNS) -> DataFrame:
    """Rows holding NaN or an infinite measurement."""
    return obs.where(non_finite(columns))


def check_duplicates(obs: DataFrame, keys: list[str] = DUPLICATE_KEYS) -> DataFrame:
    """Key combinations held by more than one row, with their row count ``n``."""
    return obs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def expected_dates(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date of [start, end]."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("missing_date")
    )


def check_loaded(obs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Dates of [start, end] on which the table holds no row."""
    present = (
        obs.where(F.col("observation_date").between(F.lit(start), F.lit(end)))
        .select(F.col("observation_date").alias("missing_date"))
        .distinct()
    )
    # The range bounds this side: at most (end - start + 1) rows.
    return expected_dates(obs.sparkSession, start, end).join(F.broadcast(present), "missing_date", "left_anti")


CHECK_NAMES = ["required_fields", "non_negative", "diameter_order", "duplicates", "day_loaded"]


def check_report(obs: DataFrame, start: dt.date, end: dt.date,
                 required: list[str] = REQUIRED_COLUMNS,
                 non_negative: list[str] = NON_NEGATIVE_COLUMNS,
                 duplicate_keys: list[str] = DUPLICATE_KEYS) -> DataFrame:
    """One row per check: check, violations, passed.

    The three row-level checks share one scan and one aggregate; the
    duplicate and day checks are their own small aggregates.
    """
    row_level = obs.agg(
        F.count_if(missing_required(required)).alias("required_fields"),
        F.count_if(negative_measure(non_negative)).alias("non_negative"),
        F.count_if(diameters_out_of_order()).alias("diameter_order"),
    )
    counts = row_level.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("violations"))
                for n in ["required_fields", "non_negative", "diameter_order"]
            ])
        ).alias("c")
    ).select("c.*")
    dups = check_duplicates(obs, duplicate_keys).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("duplicates").alias("check"), "violations"
    )
    days = check_loaded(obs, start, end).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("day_loaded").alias("check"), "violations"
    )
    return counts.unionByName(dups).unionByName(days).withColumn("passed", F.col("violations") == 0)
