"""Table layout jobs: creation from the declared fields, clustered writes, repair, re-run cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perigee.jobs.common import fresh_store, prepare
from perigee.operators import objects
from perigee.plans import layout
from perigee.plans.load import stored_rows_on
from perigee.plans.workspace import cut_lineage, new_folder
from perigee.sources import tables
from perigee.sources.tables import OBSERVATION_COLUMNS


def create_partitioned_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table from the declared fields; rows missing a required field are quarantined."""
    prepare(spark)
    fields = tables.table_fields(spark, data_dir)
    path = new_folder(spark, "observations")
    quarantine = new_folder(spark, "quarantine-rows")
    rows = tables.read_table(spark, data_dir, "neo_observations")
    layout.create_partitioned_table(spark, fields, rows, path, quarantine)
    return layout.read_declared(spark, path)


def clustered_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations by day with clustered rows; return the written table."""
    prepare(spark)
    path = new_folder(spark, "observations")
    layout.clustered_write(tables.observations(spark, data_dir), path)
    return layout.read_table(spark, path)


def layout_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a table kept without day partitions or clustering; return it after repair."""
    prepare(spark)
    existing = new_folder(spark, "observations")
    tables.read_table(spark, data_dir, "neo_observations").write.parquet(existing)
    fields = tables.table_fields(spark, data_dir)
    layout.repair_layout(spark, existing, fields, staging_path=new_folder(spark, "observations-staging"),
                         backup_path=new_folder(spark, "observations-replaced"))
    return layout.read_declared(spark, existing)


def dedupe_reruns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse rows repeated by re-run loads; only day partitions holding repeats are rewritten."""
    prepare(spark)
    store = fresh_store(spark, data_dir)
    table = layout.read_table(spark, store)
    days = [r[0] for r in objects.days_with_reruns(table).collect()]
    if days:
        cleaned = cut_lineage(objects.dedupe_reruns(stored_rows_on(spark, store, days)))
        layout.clustered_write(cleaned.select(*OBSERVATION_COLUMNS), store, mode="overwrite")
    return layout.read_table(spark, store)


DEDUPED_OBSERVATIONS_SQL = f"""
SELECT {", ".join(tables.OBSERVATION_VALUE_COLUMNS)}, min(ingestion_timestamp) AS ingestion_timestamp
FROM neo_observations GROUP BY ALL
"""

