"""Per-object views of the observation table and removal of re-run copies.

About a tenth of all rows can belong to a single object, so these are
aggregations (partial aggregation folds the hot object map-side) rather than
window functions, which would put all of that object's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perigee.functions import json_fields as J
from perigee.plans.workspace import cut_lineage
from perigee.sources.tables import OBSERVATION_COLUMNS, OBSERVATION_VALUE_COLUMNS

DRIFT_ATTRIBUTES = [
    "name",
    "absolute_magnitude_h",
    "estimated_diameter_min_meters",
    "estimated_diameter_max_meters",
    "is_potentially_hazardous",
    "is_sentry_object",
]


def object_profile(obs: DataFrame) -> DataFrame:
    """One row per object: visits, dates, closest pass, top speed, hazard ever flagged."""
    v = F.col("relative_velocity_kmh")
    return (
        obs.where(F.col("neo_id").isNotNull())
        .groupBy("neo_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("observation_date").cast("bigint").alias("n_dates"),
            F.min("observation_date").alias("first_date"),
            F.max("observation_date").alias("last_date"),
            F.min("miss_distance_km").alias("closest_km"),
            F.max(F.when(~F.isnan(v), v)).alias("fastest_kmh"),
            F.bool_or("is_potentially_hazardous").alias("ever_hazardous"),
        )
    )


def attribute_drift(obs: DataFrame, attributes: list[str] = DRIFT_ATTRIBUTES) -> DataFrame:
    """(neo_id, attribute, n_values) where an object's attribute takes several values.

    Values are first reduced to distinct (object, attribute, value) triples, one
    narrow column per attribute type, then counted per (object, attribute).
    """
    per_object = (
        obs.where(F.col("neo_id").isNotNull())
        .groupBy("neo_id")
        .agg(*[F.count_distinct(a).cast("bigint").alias(a) for a in attributes])
    )
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("n_values")) for a in attributes])
    return (
        per_object.select("neo_id", F.explode(pairs).alias("p"))
        .select("neo_id", "p.attribute", "p.n_values")
        .where(F.col("n_values") > 1)
    )


def dedupe_reruns(obs: DataFrame) -> DataFrame:
    """Collapse rows equal on every column but the load time to the earliest load.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; partial
    aggregation collapses repeats inside each task before the shuffle.
    """
    return (
        obs.groupBy(*OBSERVATION_VALUE_COLUMNS)
        .agg(F.min("ingestion_timestamp").alias("ingestion_timestamp"))
        .select(*OBSERVATION_COLUMNS)
    )


def days_with_reruns(obs: DataFrame) -> DataFrame:
    """observation_date values (NULL included) that hold at least one repeated row."""
    return (
        obs.groupBy(*OBSERVATION_VALUE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("observation_date")
        .distinct()
    )


def object_catalog(obs: DataFrame) -> DataFrame:
    """One record per object: the latest known value of each attribute, and when it was last loaded.

    Each attribute is taken on its own from the row with the latest load time at which it was
    known; ties go to the larger value. NULL, NaN and the 0 and '' that loading writes for
    fields the feed left out are not known; a false flag is. One aggregation whose partial
    results hold one value per attribute, so an object with very many rows costs no more.
    """
    known = known_attributes()
    loaded = F.col("ingestion_timestamp")
    latest = [
        F.max(F.when(value.isNotNull(), F.struct(loaded, value.alias("value"))))["value"].alias(name)
        for name, value in known.items()
    ]
    return (
        obs.where(F.col("neo_id").isNotNull())
        .groupBy("neo_id")
        .agg(*latest, F.max(loaded).alias("last_loaded"))
    )


def object_history(obs: DataFrame) -> DataFrame:
    """What was known of every object over time: one row per version of its catalogue record.

    The first version begins when the object is first loaded, a new one whenever a load changes a
    known value. Rows without an id or a load time belong to no version. An object may be loaded
    very often, so its rows are ordered within one day at a time; only one row per object and day
    is ordered over all days, to carry known values and ends of versions across them.

    Columns: neo_id, valid_from, valid_to (NULL for the current version) and the known attributes.
    """
    known = known_attributes()
    key = ["neo_id", "load_date"]
    days = Window.partitionBy("neo_id").orderBy("load_date")
    earlier_days = days.rowsBetween(Window.unboundedPreceding, -1)
    within_day = Window.partitionBy(*key).orderBy("valid_from")

    loads = (
        obs.where(F.col("neo_id").isNotNull() & F.col("ingestion_timestamp").isNotNull())
        .groupBy("neo_id", F.to_date("ingestion_timestamp").alias("load_date"), F.col("ingestion_timestamp").alias("valid_from"))
        .agg(*[F.max(value).alias(name) for name, value in known.items()])
    )
    at_end_of_day = loads.groupBy(*key).agg(
        *[F.max_by(name, F.when(F.col(name).isNotNull(), F.col("valid_from"))).alias(name) for name in known])
    at_start_of_day = at_end_of_day.select(
        *key, F.lag(F.lit(True), 1, False).over(days).alias("seen"),
        F.struct(*[F.last(name, ignorenulls=True).over(earlier_days).alias(name) for name in known]).alias("before"))

    record = F.struct(*[F.coalesce(F.last(name, ignorenulls=True).over(within_day), F.col(f"before.{name}")).alias(name)
                        for name in known])
    records = loads.join(at_start_of_day, key).select(*key, "valid_from", "seen", "before", record.alias("record"))
    previous = F.coalesce(F.lag("record").over(within_day), F.when(F.col("seen"), F.col("before")))
    versions = cut_lineage(
        records.withColumn("previous", previous).where(~F.col("record").eqNullSafe(F.col("previous")))
        .select(*key, "valid_from", "record"))

    next_day = versions.groupBy(*key).agg(F.min("valid_from").alias("first")).select(
        *key, F.lead("first").over(days).alias("next_first"))
    valid_to = F.coalesce(F.lead("valid_from").over(within_day), F.col("next_first"))
    return versions.join(next_day, key).select("neo_id", "valid_from", valid_to.alias("valid_to"), "record.*")


def known_attributes() -> dict[str, Column]:
    """The attributes of an object, NULL where a row does not know them."""
    def number(name: str) -> Column:
        return F.when(~F.isnan(name) & (F.col(name) != 0), F.col(name))

    def text(value: Column) -> Column:
        return F.when(value != "", value)

    return {
        "name": text(J.strip(F.col("name"))),
        "absolute_magnitude_h": number("absolute_magnitude_h"),
        "estimated_diameter_min_meters": number("estimated_diameter_min_meters"),
        "estimated_diameter_max_meters": number("estimated_diameter_max_meters"),
        "is_potentially_hazardous": F.col("is_potentially_hazardous"),
        "is_sentry_object": F.col("is_sentry_object"),
        "nasa_jpl_url": text(F.col("nasa_jpl_url")),
    }


def hazard_watchlist(obs: DataFrame) -> DataFrame:
    """For every daily load, the objects newly flagged hazardous or whose flag changed.

    A load is all rows loaded on one UTC day. An object is compared with the latest earlier load
    that held it, however long ago. Rows are first reduced to one per object and load, so what
    is ordered by date within an object is bounded by the number of loads.

    Columns: load_date, neo_id, change ('new', 'flagged' or 'cleared'), previous_load_date.
    """
    flags = (
        obs.where(F.col("neo_id").isNotNull() & F.col("is_potentially_hazardous").isNotNull())
        .groupBy("neo_id", F.to_date("ingestion_timestamp").alias("load_date"))
        .agg(F.bool_or("is_potentially_hazardous").alias("flag"))
    )
    before = Window.partitionBy("neo_id").orderBy("load_date")
    compared = flags.withColumns({
        "previous": F.lag("flag").over(before),
        "previous_load_date": F.lag("load_date").over(before),
    })
    change = (
        F.when(F.col("flag") & F.col("previous").isNull(), "new")
        .when(F.col("flag") & ~F.col("previous"), "flagged")
        .when(~F.col("flag") & F.col("previous"), "cleared")
    )
    return compared.select("load_date", "neo_id", change.alias("change"), "previous_load_date").where("change IS NOT NULL")
