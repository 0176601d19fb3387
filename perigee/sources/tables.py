"""Input tables and the observation schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The observation table: one row per (object, approach), in load order.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("neo_id", T.StringType()),
    T.StructField("neo_reference_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("epoch_close_approach", T.LongType()),
    T.StructField("absolute_magnitude_h", T.DoubleType()),
    T.StructField("estimated_diameter_min_meters", T.DoubleType()),
    T.StructField("estimated_diameter_max_meters", T.DoubleType()),
    T.StructField("is_potentially_hazardous", T.BooleanType()),
    T.StructField("is_sentry_object", T.BooleanType()),
    T.StructField("relative_velocity_kmh", T.DoubleType()),
    T.StructField("miss_distance_km", T.DoubleType()),
    T.StructField("miss_distance_astronomical", T.DoubleType()),
    T.StructField("miss_distance_lunar", T.DoubleType()),
    T.StructField("orbiting_body", T.StringType()),
    T.StructField("nasa_jpl_url", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])

OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]
# Every column but the load time: the identity of an observation.
OBSERVATION_VALUE_COLUMNS = OBSERVATION_COLUMNS[:-1]
MEASURE_COLUMNS = [
    "absolute_magnitude_h",
    "estimated_diameter_min_meters",
    "estimated_diameter_max_meters",
    "relative_velocity_kmh",
    "miss_distance_km",
    "miss_distance_astronomical",
    "miss_distance_lunar",
]
# Physical layout of the observation table: day partitions, clustered rows.
PARTITION_COLUMN = "observation_date"
CLUSTER_COLUMNS = ["is_potentially_hazardous", "is_sentry_object", "orbiting_body"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_documents")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_observations(read_table(spark, data_dir, "neo_observations"))


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def table_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_fields")


def conform_observations(df: DataFrame) -> DataFrame:
    """Select the 17 observation columns, in order, with their declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])
