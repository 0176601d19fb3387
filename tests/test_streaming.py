"""Incremental ingest and the streaming census: restart, replay and equality with batch jobs."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

import feed_model as M
from row_compare import bag
from perigee.operators import census
from perigee.plans import layout
from perigee.sources import tables
from perigee.streaming import ingest


def write_waves(spark, folder, inbox, waves):
    """Split the fetches of ``folder`` into ``waves`` inbox files in fetched_at order."""
    fetches = tables.feed_documents(spark, folder)
    order = fetches.select("doc_id", "fetched_at").distinct().orderBy("fetched_at", "doc_id").collect()
    cut = [order[(len(order) * i) // waves]["fetched_at"] for i in range(1, waves)] + [None]
    low = None
    for i, high in enumerate(cut):
        part = fetches
        if low is not None:
            part = part.where(F.col("fetched_at") >= F.lit(low))
        if high is not None:
            part = part.where(F.col("fetched_at") < F.lit(high))
        part.coalesce(1).write.mode("overwrite").parquet(f"{inbox}/wave-{i:03d}")
        low = high


def span_days(rows):
    dates = sorted({r["run_date"] for r in rows})
    return [dates[0] + dt.timedelta(days=i) for i in range((dates[-1] - dates[0]).days + 1)]


def test_days_without_rows_are_written_only_to_remove_rows(spark):
    # Made-up documents: one day lists an approach and later breaks, the other days never have rows.
    work = tempfile.mkdtemp(prefix="perigee-test-stream-")
    listed = '{"near_earth_objects": {"2024-03-01": [{"id": "1", "name": %s, "close_approach_data": [{"close_approach_date": "2024-03-01"}]}]}}'
    first = [(1, 1, listed % '"a"')] + [(day, day, '{"near_earth_objects": {}}') for day in range(2, 6)]

    def arrive(name, fetches):
        rows = [(i, dt.date(2024, 3, day), "s", dt.datetime(2024, 3, 10, 0, i), 200, "u", body) for i, day, body in fetches]
        spark.createDataFrame(rows, ingest.FETCH_SCHEMA).write.parquet(f"{work}/inbox/{name}")
        return ingest.run_incremental_ingest(
            spark, ingest.read_fetch_stream(spark, f"{work}/inbox/*", files_per_batch=1000),
            spark.createDataFrame([], tables.OBSERVATION_SCHEMA), root=f"{work}/ingest")

    folders = arrive("first", first)
    assert [r.neo_id for r in layout.read_table(spark, folders.table).collect()] == ["1"]
    assert [f.rsplit("=")[-1] for f in glob.glob(f"{folders.staged}/run_date=*")] == ["2024-03-01"]
    arrive("second", [(9, 1, listed % "null")])
    assert spark.read.schema(tables.OBSERVATION_SCHEMA).parquet(folders.staged).count() == 0


def test_streaming_census_matches_batch_census(spark, root):
    folder = f"{root}/odd"
    work = tempfile.mkdtemp(prefix="perigee-test-census-")
    write_waves(spark, folder, f"{work}/inbox", 4)
    stream = ingest.read_fetch_stream(spark, f"{work}/inbox/wave-*")
    out = ingest.run_streaming_census(spark, stream, root=f"{work}/census")
    ingest.run_streaming_census(spark, stream, root=f"{work}/census")
    got = ingest.read_census(spark, out).collect()
    assert bag(got) == bag(census.feed_census(tables.feed_documents(spark, folder)).collect())


def test_census_of_many_documents_is_kept_in_few_files(spark):
    # Made-up fetches of one run date; the second batch fetches one document again.
    def batch(segments, minute, dates):
        body = '{"element_count": 0, "near_earth_objects": {%s}}' % ", ".join(f'"{d}": []' for d in dates)
        rows = [(100 * minute + i, dt.date(2024, 1, 1), f"s{i}", dt.datetime(2024, 1, 1, 0, minute), 200, "u", body) for i in segments]
        return spark.createDataFrame(rows, ingest.FETCH_SCHEMA)

    root = tempfile.mkdtemp(prefix="perigee-test-census-")
    update = ingest.CensusUpdate(root)
    update(batch(range(60), 1, ["2024-01-01"]), 0)
    update(batch([7], 2, ["2024-01-01", "2024-01-02"]), 1)
    assert len(glob.glob(f"{root}/census/**/*.parquet", recursive=True)) <= 4
    got = sorted((r.segment, r.date_key) for r in ingest.read_census(spark, root).collect())
    assert got == sorted([(f"s{i}", "2024-01-01") for i in range(60)] + [("s7", "2024-01-02")])
