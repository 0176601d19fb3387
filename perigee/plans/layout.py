"""The stored observation table: declared schema, day partitions, clustered rows.

The table is path-based Parquet partitioned by ``observation_date`` (NULL
dates land in their own partition). Within a day, rows are ordered by hazard
flag, sentry flag and orbiting body, so Parquet row-group statistics let
filtered reads skip data. A small layout descriptor (``_layout``) beside the
data records how the table was written.

Writes range-partition the rows on (date, cluster columns, object, epoch): a
large day is split over several tasks and files whose ranges follow each other,
so a day never has to fit in one task, and each file is sorted by the cluster
columns.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perigee.plans.workspace import path_exists
from perigee.sources.tables import CLUSTER_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, PARTITION_COLUMN

# Declared field types and the Spark types they map to.
FIELD_TYPES = {
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "INTEGER": T.LongType(),
    "FLOAT": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
}

LAYOUT = {"partition_by": [PARTITION_COLUMN], "cluster_by": CLUSTER_COLUMNS}
LAYOUT_FOLDER = "_layout"
# Beside the layout: the declared fields, and a row for each creation or repair.
FIELDS_FOLDER, ACTIONS_FOLDER = "_fields", "_actions"
# Rows per output file; keeps files of a large day at a readable size.
MAX_ROWS_PER_FILE = 5_000_000


def declared_schema(fields: DataFrame) -> tuple[T.StructType, list[str]]:
    """(schema, required column names) from a declared field list.

    The field list is a table of column declarations (name, position, type,
    mode, description); a schema has a handful of rows, so it is read on the
    driver.
    """
    rows = fields.orderBy("position").collect()
    struct_fields, required = [], []
    for r in rows:
        kind = FIELD_TYPES[r["type"].upper()]
        meta = {"comment": r["description"]} if r["description"] is not None else {}
        struct_fields.append(T.StructField(r["name"], kind, True, meta))
        if (r["mode"] or "NULLABLE").upper() == "REQUIRED":
            required.append(r["name"])
    return T.StructType(struct_fields), required


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in order, cast to their types, comments attached."""
    return df.select([
        F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields
    ])


def write_tasks(spark: SparkSession, rows: int = 0, rows_per_task: int = MAX_ROWS_PER_FILE) -> int:
    """Tasks for a partitioned write: enough that none sorts more than about one full file.

    At least the session's shuffle partitions. The count is given explicitly so that
    adaptive execution does not merge a small shuffle into one task, which would then
    create every day's file in turn.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))


def clustered(df: DataFrame) -> DataFrame:
    """Rows range-partitioned and sorted by date, then the cluster columns."""
    order = [PARTITION_COLUMN, *CLUSTER_COLUMNS]
    tie_breakers = [c for c in ("neo_id", "epoch_close_approach") if c in df.columns]
    return df.repartitionByRange(write_tasks(df.sparkSession, df.count()), *order, *tie_breakers).sortWithinPartitions(
        *order, *tie_breakers
    )


def write_layout(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([(json.dumps(LAYOUT),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/{LAYOUT_FOLDER}")


def read_layout(spark: SparkSession, path: str) -> dict | None:
    if not path_exists(spark, f"{path}/{LAYOUT_FOLDER}"):
        return None
    rows = spark.read.text(f"{path}/{LAYOUT_FOLDER}").collect()
    return json.loads(rows[0]["value"]) if rows else None


def clustered_write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write observations partitioned by day with clustered rows, plus the descriptor."""
    (clustered(df).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
     .partitionBy(PARTITION_COLUMN)
     .parquet(path))
    if read_layout(df.sparkSession, path) != LAYOUT:
        write_layout(df.sparkSession, path)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The stored table with its columns in declared order (empty tables included)."""
    df = spark.read.schema(OBSERVATION_SCHEMA).parquet(path)
    return df.select(*(columns or OBSERVATION_COLUMNS))


def bounded_scan(spark: SparkSession, path: str, start, end, columns: list[str] | None = None) -> DataFrame:
    """Rows dated in [start, end]; both bounds are required.

    The bounds become a partition filter, so only those days' files are read.
    """
    if start is None or end is None:
        raise ValueError("a read of the observation table needs both a start and an end date")
    return read_table(spark, path, columns).where(
        F.col(PARTITION_COLUMN).between(F.lit(start), F.lit(end))
    )


def hazard_lookup(spark: SparkSession, path: str, day) -> DataFrame:
    """Potentially hazardous approaches of one date, reading only that date."""
    return bounded_scan(spark, path, day, day).where(F.col("is_potentially_hazardous"))


def record_action(spark: SparkSession, path: str, schema: T.StructType, action: str) -> str:
    """Keep the declared fields and what was done with the table beside its data."""
    if action != "exists" or not path_exists(spark, f"{path}/{FIELDS_FOLDER}"):
        spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{path}/{FIELDS_FOLDER}")
    spark.range(1).select(F.lit(action).alias("action"), F.current_timestamp().alias("done_at")).coalesce(
        1).write.mode("append").parquet(f"{path}/{ACTIONS_FOLDER}")
    return action


def layout_actions(spark: SparkSession, path: str) -> DataFrame:
    """What creations and repairs did with the table: ``action``, ``done_at``."""
    return spark.read.parquet(f"{path}/{ACTIONS_FOLDER}")


def read_declared(spark: SparkSession, path: str) -> DataFrame:
    """A created or repaired table with its declared columns, in order and with all comments.

    The files hold no comment for the partition column, so the kept declaration supplies it.
    """
    text = spark.read.text(f"{path}/{FIELDS_FOLDER}").first()["value"]
    schema = T.StructType.fromJson(json.loads(text))
    return conform(spark.read.schema(schema).parquet(path), schema)


def create_partitioned_table(spark: SparkSession, fields: DataFrame, rows: DataFrame, path: str,
                             quarantine_path: str) -> str:
    """Create the table from the declared field list; 'exists' if it is already there.

    Rows with NULL in a REQUIRED column are written to ``quarantine_path``
    instead. Returns the action taken, 'exists' or 'created', and records it with the table.
    """
    schema, required = declared_schema(fields)
    if path_exists(spark, path):
        existing = spark.read.parquet(path)
        if [(f.name, f.dataType) for f in existing.select(*schema.names).schema.fields] == \
                [(f.name, f.dataType) for f in schema.fields]:
            return record_action(spark, path, schema, "exists")
        raise ValueError(f"{path} holds a table with another schema; repair its layout first")
    conformed = conform(rows, schema)
    broken = F.lit(False)
    for c in required:
        broken = broken | F.col(c).isNull()
    conformed.where(broken).write.mode("append").parquet(quarantine_path)
    clustered_write(conformed.where(~broken), path, mode="errorifexists")
    return record_action(spark, path, schema, "created")


def layout_matches(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """True if the table has exactly the declared columns and types and the declared layout.

    A partitioned table lists its partition column last when read, so columns
    are compared by name; reads select them in declared order.
    """
    df = spark.read.parquet(path)
    same_columns = {f.name: f.dataType for f in df.schema.fields} == {f.name: f.dataType for f in schema.fields}
    return same_columns and read_layout(spark, path) == LAYOUT


def repair_layout(spark: SparkSession, path: str, fields: DataFrame, staging_path: str,
                  backup_path: str) -> str:
    """Bring the table at ``path`` into the declared layout without losing a row.

    'exists' if it already matches. Otherwise its rows are conformed and written
    clustered to ``staging_path``; only if the staged row count equals the old
    one is the old table moved to ``backup_path`` and the staged one moved into
    place ('rewritten'). A missing table is created empty ('created'). The action is
    also recorded with the table.
    """
    schema, _ = declared_schema(fields)
    if not path_exists(spark, path):
        clustered_write(spark.createDataFrame([], schema), path, mode="errorifexists")
        return record_action(spark, path, schema, "created")
    if layout_matches(spark, path, schema):
        return record_action(spark, path, schema, "exists")
    old = spark.read.parquet(path)
    clustered_write(conform(old, schema), staging_path, mode="errorifexists")
    before, after = old.count(), spark.read.parquet(staging_path).count()
    if before != after:
        raise RuntimeError(f"layout repair of {path} stopped: {before} rows before, {after} staged")
    move_folder(spark, path, backup_path)
    move_folder(spark, staging_path, path)
    return record_action(spark, path, schema, "rewritten")


def move_folder(spark: SparkSession, src: str, dst: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.hadoop.fs.Path(src)
    if not source.getFileSystem(conf).rename(source, jvm.org.apache.hadoop.fs.Path(dst)):
        raise RuntimeError(f"could not move {src} to {dst}")
