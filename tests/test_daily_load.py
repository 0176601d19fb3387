"""The daily load from the command line, and streaming state across stops."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

import feed_model as M
from row_compare import bag, fetch_rows
from perigee.__main__ import main
from perigee.jobs.common import observation_store
from perigee.plans import layout
from perigee.plans.workspace import latest_version, write_version
from perigee.sources import raw_store, tables
from perigee.streaming import ingest


def good_days(rows, n):
    """The first run dates whose documents all load and list approaches."""
    blocked, batch = M.day_batches(rows, {r["run_date"] for r in rows})
    return sorted(d for d, listed in batch.items() if listed and not blocked[d])[:n]


def test_two_runs_build_one_table_from_nothing(spark, root):
    folder, into = f"{root}/sf0.001", tempfile.mkdtemp(prefix="perigee-test-load-") + "/tables"
    rows = fetch_rows(spark, folder)
    days = good_days(rows, 2)
    for day in days:
        assert main(["load", folder, "--into", into, "--date", day.isoformat()]) == 0
    expected = M.replay([], rows, days)
    got = layout.read_table(spark, f"{into}/observations").collect()
    assert got and bag(got, M.VALUE_COLUMNS) == bag(expected, M.VALUE_COLUMNS)
    # A day that the feed never delivered fails the run and changes nothing.
    assert main(["load", folder, "--into", into, "--date", "1999-01-01"]) == 1
    assert layout.read_table(spark, f"{into}/observations").count() == len(got)


def test_a_changed_input_gives_new_rows(spark, root):
    folder = tempfile.mkdtemp(prefix="perigee-test-input-")
    day = dt.date(2024, 1, 10)
    obs = tables.observations(spark, f"{root}/sf0.001").where(F.col("observation_date") == F.lit(day))
    obs.write.parquet(f"{folder}/neo_observations.parquet")
    n = layout.read_table(spark, observation_store(spark, folder)).count()
    obs.write.mode("append").parquet(f"{folder}/neo_observations.parquet")
    assert n and layout.read_table(spark, observation_store(spark, folder)).count() == 2 * n


def test_an_unfinished_version_does_not_count(spark):
    path = tempfile.mkdtemp(prefix="perigee-test-state-") + "/state"
    assert latest_version(spark, path) is None
    for n in range(4):
        write_version(spark.range(n), path)
    spark.range(99).write.parquet(f"{path}/4")
    assert spark.read.parquet(latest_version(spark, path)).count() == 3
    write_version(spark.range(5), path)
    assert spark.read.parquet(latest_version(spark, path)).count() == 5


class Stop(Exception):
    pass


def test_ingest_stopped_at_any_state_write_ends_with_the_same_table(spark, root, monkeypatch):
    folder, work = f"{root}/sf0.001", tempfile.mkdtemp(prefix="perigee-test-stop-")
    rows = fetch_rows(spark, folder)
    days = good_days(rows, 2)
    start = tables.observations(spark, folder).where(F.col("observation_date").isin(days))
    batch = tables.feed_documents(spark, folder).where(F.col("run_date").isin(days))
    folders = ingest.IngestFolders(f"{work}/ingest")
    ingest.prepare_ingest(spark, folders, start)
    handler, stops = ingest.IncrementalIngest(folders), 0
    while True:
        left = stops

        def write_or_stop(df, path):
            nonlocal left
            if left == 0:
                raise Stop
            left -= 1
            write_version(df, path)

        monkeypatch.setattr(ingest, "write_version", write_or_stop)
        monkeypatch.setattr(raw_store, "write_version", write_or_stop)
        try:
            handler.process(batch)
            break
        except Stop:
            stops += 1
    assert stops >= 4
    expected = M.backfill([r.asDict() for r in start.collect()], rows, days)
    assert bag(layout.read_table(spark, folders.table).collect(), M.VALUE_COLUMNS) == bag(expected, M.VALUE_COLUMNS)
