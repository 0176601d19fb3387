"""Load rules against the plain-Python model: backfill, day-by-day replay, daily ingest."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

import feed_model as M
from row_compare import bag
from perigee.operators import documents as D
from perigee.operators import flatten
from perigee.plans import load
from perigee.sources import tables

FOLDERS = ["sf0.001", "odd"]


def span_days(fetches):
    dates = sorted({f["run_date"] for f in fetches})
    first, last = dates[0], dates[-1]
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def stored_copy(spark, folder):
    store = tempfile.mkdtemp(prefix="store-", dir=tempfile.mkdtemp(prefix="perigee-test-"))
    load.copy_table(tables.observations(spark, folder), store)
    return store


def stored_rows(spark, folder):
    return [r.asDict() for r in tables.observations(spark, folder).collect()]


def values_bag(rows):
    return bag(rows, M.VALUE_COLUMNS)


def test_documents_are_judged_from_their_flattened_rows(spark):
    # Made-up documents: good and broken objects together, nothing listed, text that is not JSON.
    good, broken = ('{"id": "%s", "name": %s, "close_approach_data": [{}, {}]}' % x for x in (("1", '"a"'), ("2", "null")))
    bodies = {
        "ok": '{"near_earth_objects": {"2024-03-10": [%s]}}' % good,
        "failed": '{"near_earth_objects": {"2024-03-10": [%s, %s]}}' % (good, broken),
        "failed list": '{"near_earth_objects": {"2024-03-10": [%s], "2024-03-11": null}}' % good,
        "failed object without approaches": '{"near_earth_objects": {"2024-03-10": [{"name": null}]}}',
        "failed feed": '{"near_earth_objects": null}',
        "empty": '{"near_earth_objects": {"2024-03-10": []}}',
        "invalid_json": "<html>busy</html>",
    }
    current = spark.createDataFrame(
        [(dt.date(2024, 3, 10), segment, i, body) for i, (segment, body) in enumerate(bodies.items())],
        "run_date date, segment string, doc_id long, body string")
    status, rows = load.parse_once(current)
    assert {r.segment: r.verdict for r in status.collect()} == {name: name.split()[0] for name in bodies}
    assert status.count() == len(bodies)
    assert [r.neo_id for r in rows.collect()] == ["1", "1"]
    # No search through nested lists beside the flattening.
    plan = flatten.rows_with_findings(D.with_parsed(current), ["doc_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "exists(" not in plan and plan.lower().count("parsejson") == 1
