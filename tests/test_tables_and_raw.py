"""Raw landing round trip and the stored table's layout."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from row_compare import bag
from perigee.operators import documents as D
from perigee.plans import layout
from perigee.sources import raw_store, tables

FETCH_DDL = "doc_id long, run_date date, segment string, fetched_at timestamp, http_status int, request_url string, body string"


def fetch(doc_id, day, segment, minute, status, body):
    return (doc_id, day, segment, dt.datetime(2024, 1, 1, 0, minute), status, "u", body)


def test_raw_round_trip_keeps_bytes(spark):
    # Made-up responses: multi-line, padded, non-ASCII, truncated and empty bodies.
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    bodies = {
        (d1, "a"): '{\r\n  "near_earth_objects": {}\n}\n\n',
        (d1, "b"): '  {"name": "　(2099 AB)\t", "x": "café"}  ',
        (d2, "a"): '{"truncated": [1, 2',
        (d2, "b"): "",
    }
    rows = [fetch(i, d, s, i, 200, b) for i, ((d, s), b) in enumerate(bodies.items())]
    rows.append(fetch(99, d1, "a", 59, 503, "<html>busy</html>"))
    fetches = spark.createDataFrame(rows, FETCH_DDL)
    root = tempfile.mkdtemp(prefix="perigee-test-raw-")
    assert raw_store.land(D.current_documents(fetches), root) == 4
    got = {(r.run_date, r.segment): r.body for r in raw_store.read_raw(spark, root).collect()}
    assert got == bodies
    folders = {os.path.relpath(os.path.dirname(p), root) for p in glob.glob(f"{root}/**/*.txt", recursive=True)}
    assert folders == {"run_date=2024-01-01", "run_date=2024-01-02"}
    # Only day 2 is read for a day-2 range.
    assert {r.run_date for r in raw_store.read_raw(spark, root, d2, d2).collect()} == {d2}

    # A newer fetch replaces one document and leaves the other files alone.
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/run_date=2024-01-02/*.txt")}
    assert before
    newer = spark.createDataFrame([fetch(7, d1, "a", 58, 200, "{}")], FETCH_DDL)
    assert raw_store.land(D.current_documents(fetches.unionByName(newer)), root) == 1
    got = {(r.run_date, r.segment): r.body for r in raw_store.read_raw(spark, root).collect()}
    assert got[(d1, "a")] == "{}" and got[(d2, "a")] == bodies[(d2, "a")]
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/run_date=2024-01-02/*.txt")}
    assert before == after
    # Landing the same documents again writes nothing.
    assert raw_store.land(D.current_documents(fetches.unionByName(newer)), root) == 0
    # An older fetch never replaces a newer one.
    assert raw_store.land(D.current_documents(fetches), root) == 0


def test_many_documents_of_a_day_share_files(spark):
    day = dt.date(2024, 1, 1)
    # Made-up responses; some hold the characters that the store itself uses.
    bodies = {f"s/{i} =%": f"{i}\n\x1e\x1b1\x1b" * (i % 4) for i in range(60)}
    fetches = spark.createDataFrame([fetch(i, day, s, 1, 200, b) for i, (s, b) in enumerate(bodies.items())], FETCH_DDL)
    root = tempfile.mkdtemp(prefix="perigee-test-raw-")
    assert raw_store.land(D.current_documents(fetches), root) == 60
    assert len(glob.glob(f"{root}/run_date=*/**/*.txt", recursive=True)) <= 4
    assert {r.segment: r.body for r in raw_store.read_raw(spark, root).collect()} == bodies


def test_clustered_write_orders_rows_within_each_day(spark, root):
    obs = tables.observations(spark, f"{root}/sf0.01")
    path = tempfile.mkdtemp(prefix="perigee-test-layout-")
    layout.clustered_write(obs, path)
    stored = layout.read_table(spark, path)
    assert bag(stored.collect()) == bag(obs.collect())
    for folder in sorted(glob.glob(f"{path}/observation_date=*"))[:40]:
        files = sorted(glob.glob(f"{folder}/*.parquet"))
        keys = []
        for f in files:
            for r in spark.read.parquet(f).select(*tables.CLUSTER_COLUMNS).collect():
                keys.append(tuple((v is not None, v) for v in r))
        assert keys == sorted(keys), folder


def test_write_tasks_follow_the_rows(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert layout.write_tasks(spark) == layout.write_tasks(spark, 100, 1000) == least
    assert layout.write_tasks(spark, 1000 * least + 1, 1000) == least + 1


def test_bounded_scan_needs_both_bounds_and_prunes(spark, root):
    obs = tables.observations(spark, f"{root}/sf0.001")
    path = tempfile.mkdtemp(prefix="perigee-test-bounded-")
    layout.clustered_write(obs, path)
    with pytest.raises(ValueError):
        layout.bounded_scan(spark, path, dt.date(2024, 1, 1), None)
    day = dt.date(2024, 1, 10)
    df = layout.hazard_lookup(spark, path, day)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(observation_date" in scan and "= 2024-01-10)" in scan
    expected = obs.where((F.col("observation_date") == F.lit(day)) & F.col("is_potentially_hazardous"))
    assert bag(df.collect()) == bag(expected.collect())


def test_create_partitioned_table_quarantines_required_nulls(spark, root):
    folder = f"{root}/odd"
    fields = tables.table_fields(spark, folder)
    rows = tables.read_table(spark, folder, "neo_observations")
    work = tempfile.mkdtemp(prefix="perigee-test-create-")
    action = layout.create_partitioned_table(spark, fields, rows, f"{work}/t", f"{work}/q")
    assert action == "created"
    written, quarantined = spark.read.parquet(f"{work}/t"), spark.read.parquet(f"{work}/q")
    assert quarantined.where(F.col("neo_id").isNotNull()).count() == 0
    assert written.count() + quarantined.count() == rows.count()
    assert written.where(F.col("neo_id").isNull()).count() == 0
    assert spark.read.parquet(f"{work}/t").schema["neo_id"].metadata.get("comment")
    assert layout.create_partitioned_table(spark, fields, rows, f"{work}/t", f"{work}/q") == "exists"
    assert sorted(r.action for r in layout.layout_actions(spark, f"{work}/t").collect()) == ["created", "exists"]
    declared = layout.read_declared(spark, f"{work}/t")
    comments = {r["name"]: r["description"] for r in fields.collect() if r["description"] is not None}
    assert {f.name: f.metadata["comment"] for f in declared.schema if "comment" in f.metadata} == comments
    assert "observation_date" in comments and bag(declared.collect()) == bag(written.select(*declared.columns).collect())
    assert os.path.isdir(f"{work}/t/observation_date=__HIVE_DEFAULT_PARTITION__")


def test_layout_repair_keeps_every_row(spark, root):
    folder = f"{root}/odd"
    fields = tables.table_fields(spark, folder)
    work = tempfile.mkdtemp(prefix="perigee-test-repair-")
    tables.read_table(spark, folder, "neo_observations").write.parquet(f"{work}/t")
    action = layout.repair_layout(spark, f"{work}/t", fields, f"{work}/staging", f"{work}/old")
    assert action == "rewritten"
    schema, _ = layout.declared_schema(fields)
    repaired = spark.read.parquet(f"{work}/t").select(*schema.names)
    assert bag(repaired.collect()) == bag(tables.read_table(spark, folder, "neo_observations").collect())
    assert os.path.isdir(f"{work}/old")
    assert layout.repair_layout(spark, f"{work}/t", fields, f"{work}/staging2", f"{work}/old2") == "exists"
