"""Load changes, the raw archive, failure alerts and object history against plain Python."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

import feed_model as M
from row_compare import bag, fetch_rows
from perigee.jobs import ledger
from perigee.operators import failures, objects
from perigee.operators.documents import current_documents
from perigee.sources import tables
from perigee.sources.tables import OBSERVATION_SCHEMA, OBSERVATION_VALUE_COLUMNS

FOLDERS = pytest.mark.parametrize("folder", ["odd", "sf0.01"])


def alerts(attempts, kind):
    """attempts: (run_date, segment, at, id, outcome, failed)"""
    out, open_alerts = [], {}
    for day, segment, at, i, outcome, failed in sorted(set(attempts), key=lambda a: (a[2], a[3])):
        alert = open_alerts.get((day, segment))
        if failed and alert is None:
            alert = open_alerts[day, segment] = [kind, i, day, segment, at, None, 0, None]
            out.append(alert)
        if failed:
            alert[6:] = [alert[6] + 1, outcome]
        elif alert:
            alert[5] = at
            del open_alerts[day, segment]
    return Counter(map(tuple, out))


@FOLDERS
def test_one_alert_per_series_of_failures(spark, root, folder):
    path = f"{root}/{folder}"
    fetched = []
    for f in {f["doc_id"]: f for f in fetch_rows(spark, path)}.values():
        verdict = M.verdict(f["http_status"], f["body"])
        fetched.append((f["run_date"], f["segment"], f["fetched_at"], f["doc_id"], verdict, verdict not in ("ok", "empty")))
    loaded = [(r.run_date, r.segment, r.started_at, r.run_id, r.state, r.state != "success")
              for r in tables.load_runs(spark, path).collect()
              if r.state in ("success", "failed", "killed", "up_for_retry")]
    assert bag(ledger.failure_alerts_job(spark, path).collect()) == alerts(fetched, "fetch") + alerts(loaded, "load")


def test_alert_opens_once_and_resolves(spark):
    day, at = dt.date(2024, 1, 5), lambda hour: dt.datetime(2024, 1, 5, hour)
    states = ["success", "failed", None, "killed", "success", "success", "running", "failed"]
    rows = [(i, day, "a", s, at(i)) for i, s in enumerate(states)]
    found = failures.failure_series(failures.load_attempts(
        spark.createDataFrame(rows + rows[:3], "run_id long, run_date date, segment string, state string, started_at timestamp")), "load")
    assert {(r.first_id, r.opened_at, r.resolved_at, r.failures, r.last_reason) for r in found.collect()} == {
        (1, at(1), at(4), 2, "killed"), (7, at(7), None, 1, "failed")}


def test_history_spans_days_and_returning_values(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    row = lambda when, **known: tuple({"neo_id": "a", "ingestion_timestamp": when, **known}.get(f.name) for f in OBSERVATION_SCHEMA)
    rows = [row(at(1, 1)), row(at(1, 5), name=" x "), row(at(3, 1), name=""), row(at(3, 2), name="y"), row(at(3, 2), name="w"),
            row(at(4, 1), name="y"), row(at(6, 1), name="x"), row(None, name="z")]
    history = objects.object_history(spark.createDataFrame(rows * 2, OBSERVATION_SCHEMA)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.name) for r in history] == [
        (at(1, 1), at(1, 5), None), (at(1, 5), at(3, 2), "x"), (at(3, 2), at(6, 1), "y"), (at(6, 1), None, "x")]
    assert objects.object_history(spark.createDataFrame([], OBSERVATION_SCHEMA)).isEmpty()
