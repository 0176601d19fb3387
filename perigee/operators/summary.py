"""Daily and ranged summaries of the observation table.

All are ``groupBy`` aggregates with map-side partial aggregation. The daily
approximate distinct count uses an HLL sketch, whose state is kept with the
daily summary so that weeks and other ranges merge day sketches instead of
rescanning rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# log2 of the HLL sketch's bucket count: 2^12 buckets give about 1.6% standard
# error; 15 keeps the daily counts well within 2% at every scale tested.
SKETCH_LG_K = 15

# Days that the trailing view covers; rows loaded later than that never appear in it.
TRAILING_DAYS = 7

SUMMARY_COLUMNS = [
    "observation_date",
    "total_observations",
    "unique_neos",
    "hazardous_count",
    "non_hazardous_count",
    "sentry_count",
    "non_sentry_count",
    "closest_approach_km",
    "farthest_approach_km",
    "avg_miss_distance_km",
    "total_miss_distance_km",
    "closest_approach_lunar",
    "farthest_approach_lunar",
    "avg_miss_distance_lunar",
    "smallest_neo_min_m",
    "largest_neo_max_m",
    "avg_diameter_m",
    "avg_diameter_min_m",
    "slowest_velocity_kmh",
    "fastest_velocity_kmh",
    "avg_velocity_kmh",
    "orbiting_earth_count",
    "orbiting_mars_count",
]


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def metric_columns(unique_neos: Column) -> list[Column]:
    """The 22 daily metrics, in order, given the distinct-object expression."""
    h, s = F.col("is_potentially_hazardous"), F.col("is_sentry_object")
    km, lunar = F.col("miss_distance_km"), F.col("miss_distance_lunar")
    dmin, dmax = F.col("estimated_diameter_min_meters"), F.col("estimated_diameter_max_meters")
    v, body = F.col("relative_velocity_kmh"), F.col("orbiting_body")
    return [
        F.count(F.lit(1)).alias("total_observations"),
        unique_neos.cast("bigint").alias("unique_neos"),
        _count_if(h).alias("hazardous_count"),
        _count_if(~h).alias("non_hazardous_count"),
        _count_if(s).alias("sentry_count"),
        _count_if(~s).alias("non_sentry_count"),
        F.min(km).alias("closest_approach_km"),
        F.max(km).alias("farthest_approach_km"),
        F.avg(km).alias("avg_miss_distance_km"),
        F.sum(km).alias("total_miss_distance_km"),
        F.min(lunar).alias("closest_approach_lunar"),
        F.max(lunar).alias("farthest_approach_lunar"),
        F.avg(lunar).alias("avg_miss_distance_lunar"),
        F.min(dmin).alias("smallest_neo_min_m"),
        F.max(dmax).alias("largest_neo_max_m"),
        F.avg(dmax).alias("avg_diameter_m"),
        F.avg(dmin).alias("avg_diameter_min_m"),
        F.min(v).alias("slowest_velocity_kmh"),
        F.max(v).alias("fastest_velocity_kmh"),
        F.avg(v).alias("avg_velocity_kmh"),
        _count_if(body == "Earth").alias("orbiting_earth_count"),
        _count_if(body == "Mars").alias("orbiting_mars_count"),
    ]


def daily_summary_with_sketch(obs: DataFrame, exact: bool = False) -> DataFrame:
    """The daily summary plus ``neo_sketch``, the day's mergeable HLL state.

    With ``exact`` the stored ``unique_neos`` is an exact distinct count (the
    sketch is still kept for merging days into weeks or ranges).
    """
    # The sketch skips empty strings, so ids get a prefix.
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), F.col("neo_id")), SKETCH_LG_K)
    unique = F.count_distinct("neo_id") if exact else F.lit(0)
    out = obs.groupBy("observation_date").agg(*metric_columns(unique), sketch.alias("neo_sketch"))
    if not exact:
        out = out.withColumn("unique_neos", F.hll_sketch_estimate("neo_sketch"))
    return out.select(*SUMMARY_COLUMNS, "neo_sketch")


def daily_summary(obs: DataFrame) -> DataFrame:
    """The 22 daily metrics, one row per observation_date (NULL dates included).

    ``unique_neos`` is an HLL estimate.
    """
    return daily_summary_with_sketch(obs).drop("neo_sketch")


def daily_summary_exact(obs: DataFrame) -> DataFrame:
    """The daily summary with an exact distinct-object count."""
    return obs.groupBy("observation_date").agg(*metric_columns(F.count_distinct("neo_id"))).select(
        *SUMMARY_COLUMNS
    )


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.date_trunc("week", date).cast("date")


def weekly_unique_neos(day_summary: DataFrame) -> DataFrame:
    """Per Monday-to-Sunday week: exact rows and an HLL estimate of distinct objects.

    Reads the stored daily summary (with ``neo_sketch``); the estimate comes
    from merging day sketches, so no observation row is read again.
    """
    return (
        day_summary.where(F.col("observation_date").isNotNull())
        .groupBy(week_start(F.col("observation_date")).alias("week_start"))
        .agg(
            F.sum("total_observations").cast("bigint").alias("total_observations"),
            F.hll_sketch_estimate(F.hll_union_agg("neo_sketch")).alias("unique_neos"),
        )
    )


def load_verification(obs: DataFrame, day: dt.date) -> DataFrame:
    """One row for a loaded day: rows, distinct objects, closest approach, hazardous rows."""
    rows = obs.where(F.col("observation_date") == F.lit(day))
    return rows.agg(
        F.lit(day).alias("execution_date"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("neo_id").cast("bigint").alias("unique_neos"),
        F.min("miss_distance_km").alias("closest_approach_km"),
        F.sum(F.when(F.col("is_potentially_hazardous"), 1).otherwise(0)).cast("bigint").alias("hazardous_count"),
    )


def verify_days(obs: DataFrame, days: list[dt.date]) -> DataFrame:
    """``load_verification`` for several days at once: one row per day, zeros for empty days."""
    wanted = obs.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(d) for d in sorted(days)])).alias("execution_date")
    )
    per_day = (
        obs.where(F.col("observation_date").isin(days))
        .groupBy(F.col("observation_date").alias("execution_date"))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct("neo_id").cast("bigint").alias("unique_neos"),
            F.min("miss_distance_km").alias("closest_approach_km"),
            F.sum(F.when(F.col("is_potentially_hazardous"), 1).otherwise(0)).cast("bigint").alias("hazardous_count"),
        )
    )
    return wanted.join(F.broadcast(per_day), "execution_date", "left").select(
        "execution_date",
        F.coalesce("record_count", F.lit(0).cast("bigint")).alias("record_count"),
        F.coalesce("unique_neos", F.lit(0).cast("bigint")).alias("unique_neos"),
        "closest_approach_km",
        "hazardous_count",
    )


def trailing_volume(obs: DataFrame, as_of: dt.date | None = None, days: int = TRAILING_DAYS) -> DataFrame:
    """Rows, distinct objects and hazardous rows per date since ``as_of - days``, newest first."""
    since = F.date_sub(F.lit(as_of) if as_of else F.current_date(), days)
    return (
        obs.where(F.col("observation_date") >= since)
        .groupBy("observation_date")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct("neo_id").cast("bigint").alias("unique_neos"),
            _count_if(F.col("is_potentially_hazardous")).alias("hazardous_count"),
        )
        .orderBy(F.col("observation_date").desc())
    )


def range_summary(obs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One dashboard row for the dates [start, end]."""
    rows = obs.where(F.col("observation_date").between(F.lit(start), F.lit(end)))
    return rows.agg(
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        F.count(F.lit(1)).alias("total_observations"),
        F.count_distinct("neo_id").cast("bigint").alias("unique_neos"),
        _count_if(F.col("is_potentially_hazardous")).alias("hazardous_count"),
        _count_if(F.col("is_sentry_object")).alias("sentry_count"),
        F.min("miss_distance_km").alias("closest_approach_km"),
        F.max("relative_velocity_kmh").alias("fastest_velocity_kmh"),
        F.count_distinct("observation_date").cast("bigint").alias("days_with_data"),
    )


def orbiting_body_counts(obs: DataFrame) -> DataFrame:
    """Rows per (observation_date, orbiting_body), bodies taken as stored."""
    return obs.groupBy("observation_date", "orbiting_body").agg(F.count(F.lit(1)).alias("n"))


def closest_approaches_weekly(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` closest approaches of each week (Monday to Sunday) by observation date.

    Copies of an approach count once. Rows without an object, a date or a finite distance above
    0 are left out. Equal distances rank by earlier date, then by object id. Every task passes on
    only its own ``k`` best of a week (Spark limits ranked windows before the shuffle for ``k`` up to
    1000), so a week that holds most of the rows is never sorted in one task.

    Columns: week_start, rank (from 1), neo_id, observation_date, miss_distance_km.
    """
    distance = F.col("miss_distance_km")
    approaches = (
        obs.where(F.col("neo_id").isNotNull() & F.col("observation_date").isNotNull())
        .where((distance > 0) & (distance < float("inf")))
        .select("neo_id", "observation_date", "miss_distance_km")
        .distinct()
        .withColumn("week_start", F.trunc("observation_date", "week"))
    )
    order = Window.partitionBy("week_start").orderBy("miss_distance_km", "observation_date", "neo_id")
    return (
        approaches.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("week_start", "rank", "neo_id", "observation_date", "miss_distance_km")
    )


def late_loads(obs: DataFrame, max_delay: int = TRAILING_DAYS) -> DataFrame:
    """Rows loaded more than ``max_delay`` days after their approach date, with that delay.

    Days are calendar days in UTC. Every row is judged by its own load time, repeats included.
    """
    delay = F.date_diff(F.to_date("ingestion_timestamp"), "observation_date")
    return obs.withColumn("delay_days", delay).where(F.col("delay_days") > max_delay)
