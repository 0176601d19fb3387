"""Field profile, changes between fetches, hazard alerts and the table audit against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import feed_model as M
from row_compare import bag, fetch_rows
from perigee.operators.field_profile import feed_field_profile
from perigee.operators.versions import refetch_changes
from perigee.sources import tables
from perigee.streaming import alerts, ingest

DAY = dt.date(2024, 1, 5)


def fetch(spark, bodies, status=200):
    """Made-up fetches of one run date, an hour apart."""
    at = dt.datetime(2024, 1, 5, 1)
    rows = [(i, DAY, "a", at + dt.timedelta(hours=i), status, "", b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, ingest.FETCH_SCHEMA)


def neo(i, km="10", **more):
    return {"id": i, "name": f" {i} ", "close_approach_data": [{"close_approach_date": "2024-01-05", "miss_distance": {"kilometers": km}}], **more}


def feed(*objects):
    return {"near_earth_objects": {"2024-01-05": list(objects)}}


def profile(fetches):
    out = defaultdict(lambda: [0, set(), set()])

    def walk(value, path, f):
        named = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}[type(value)]
        if path:
            entry = out[path, named]
            entry[0] += 1
            entry[1].add(f["doc_id"])
            entry[2].add(f["run_date"])
        for key, child in value.items() if isinstance(value, dict) else []:
            walk(child, f"{path}/*" if path == "/near_earth_objects" else f"{path}/{key}", f)
        for child in value if isinstance(value, list) else []:
            walk(child, f"{path}/[]", f)

    for f in M.current_documents(fetches).values():
        document = M.parse(f["body"])
        if document is not M.ABSENT:
            walk(document, "", f)
    return Counter((*k, n, len(docs), min(days), max(days)) for k, (n, docs, days) in out.items())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_profile_of_all_fields(spark, root, folder):
    got = feed_field_profile(tables.feed_documents(spark, f"{root}/{folder}")).collect()
    assert bag(got) == profile(fetch_rows(spark, f"{root}/{folder}"))


def test_profile_finds_a_new_deep_field(spark):
    body = '{"near_earth_objects": {"2024-01-05": [{"a": {"b": [[{"near_earth_objects": {"c": NaN}}]]}, "a/b": null, "x": 1, "x": "1"}]}, "y": true}'
    got = {(r.path, r.json_type) for r in feed_field_profile(fetch(spark, ["[1, 2", body])).collect()}
    inner = "/near_earth_objects/*/[]"
    assert {(f"{inner}/a/b/[]/[]/near_earth_objects/c", "number"), (f"{inner}/a/b", "null"), (f"{inner}/x", "string"), ("/y", "boolean")} <= got
    assert (f"{inner}/x", "number") not in got


def changes(fetches):
    usable = {f["doc_id"]: f for f in fetches if M.verdict(f["http_status"], f["body"]) in ("ok", "empty")}
    versions = defaultdict(list)
    for f in sorted(usable.values(), key=lambda f: (f["fetched_at"], f["doc_id"])):
        versions[f["run_date"], f["segment"]].append(f)

    def objects(f):
        out = defaultdict(set)
        for _, row in M.flatten_document(M.parse(f["body"])) if M.verdict(200, f["body"]) == "ok" else []:
            out[row["neo_id"]].add(M.value_key(row))
        return out

    rows = Counter()
    for (day, segment), found in versions.items():
        for before, after in zip(found, found[1:]):
            old, new = objects(before), objects(after)
            for i in {*old, *new}:
                if old.get(i) != new.get(i):
                    change = "added" if i not in old else "removed" if i not in new else "revised"
                    rows[(day, segment, after["doc_id"], before["doc_id"], i, change)] += 1
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_changes_between_fetches(spark, root, folder):
    got = refetch_changes(tables.feed_documents(spark, f"{root}/{folder}")).collect()
    expected = changes(fetch_rows(spark, f"{root}/{folder}"))
    assert expected and bag(got) == expected


def test_a_reformatted_document_changes_nothing(spark):
    first = feed(neo("1"), neo("2", "1,000"), neo("3"))
    same = feed(neo("2", 1000.0), neo("2", "1e3"), neo("3"), {**neo("1"), "name": " 1"})
    documents = [first, same, "not JSON", {"near_earth_objects": {}}, feed(neo("1", 11), neo("4"))]
    got = bag(refetch_changes(fetch(spark, documents)).select("doc_id", "previous_doc_id", "neo_id", "change").collect())
    assert got == Counter([*[(3, 1, i, "removed") for i in "123"], (4, 3, "1", "added"), (4, 3, "4", "added")])


def first_reports(fetches):
    seen = {}
    for f in sorted({f["doc_id"]: f for f in fetches}.values(), key=lambda f: (f["fetched_at"], f["doc_id"])):
        if M.verdict(f["http_status"], f["body"]) != "ok":
            continue
        for _, row in M.flatten_document(M.parse(f["body"])):
            key = row["neo_id"], row["observation_date"]
            if row["is_potentially_hazardous"] and None not in key:
                alert = seen.setdefault(key, [f["doc_id"], f["fetched_at"], None])
                km = row["miss_distance_km"]
                if alert[0] == f["doc_id"] and km and km > 0:
                    alert[2] = min(km, alert[2] or km)
    return [dict(zip(("neo_id", "observation_date", "first_doc_id", "alerted_at", "miss_distance_km"), (*k, *v))) for k, v in seen.items()]


def test_alerts_survive_stops_and_replays(spark, root):
    folder, work = f"{root}/sf0.01", tempfile.mkdtemp(prefix="perigee-test-alerts-")
    fetches = tables.feed_documents(spark, folder)
    times = sorted(r[0] for r in fetches.select("fetched_at").distinct().collect())
    waves = [F.col("fetched_at") < times[30], (F.col("fetched_at") >= times[30]) & (F.col("fetched_at") < times[45]), F.col("fetched_at") >= times[45]]
    for i, wave in enumerate([*waves, waves[0]]):  # the last one delivers the first fetches again
        fetches.where(wave).write.parquet(f"{work}/inbox/wave-{i}")
        alerts.run_hazard_alerts(ingest.read_fetch_stream(spark, f"{work}/inbox/*", 1000), f"{work}/out")
    alerts.run_hazard_alerts(ingest.read_fetch_stream(spark, f"{work}/inbox/*", 1000), f"{work}/out")
    expected = first_reports(fetch_rows(spark, folder))
    assert expected and bag(alerts.read_alerts(spark, f"{work}/out").collect()) == bag(expected)
