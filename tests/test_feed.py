"""Validation and flattening against the plain-Python model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import feed_model as M
from row_compare import bag, fetch_rows
from perigee.operators import documents as D
from perigee.operators import flatten as FL

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_verdicts_match_model(spark, root, folder):
    path = f"{root}/{folder}"
    fetches = fetch_rows(spark, path)
    current = {f["doc_id"] for f in M.current_documents(fetches).values()}
    expected = bag(
        {
            "doc_id": f["doc_id"],
            "is_current": f["doc_id"] in current,
            "verdict": M.verdict(f["http_status"], f["body"]),
        }
        for f in {f["doc_id"]: f for f in fetches}.values()
    )
    got = D.document_validation(spark.read.parquet(f"{path}/feed_documents.parquet"))
    assert bag(got.select("doc_id", "is_current", "verdict").collect()) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_matches_model(spark, root, folder):
    path = f"{root}/{folder}"
    expected_rows = M.flatten_feed(fetch_rows(spark, path))
    got = FL.flatten_feed(spark.read.parquet(f"{path}/feed_documents.parquet"))
    assert got.columns == FL.FLAT_COLUMNS
    assert bag(got.collect(), FL.FLAT_COLUMNS) == bag(expected_rows, FL.FLAT_COLUMNS)
    assert len(expected_rows) > 0


def test_edge_document(spark):
    # A hand-made document exercising defaults, explicit nulls, padding and commas.
    body = """{"element_count": 5, "near_earth_objects": {"2024-03-10": [
      {"id": "1", "neo_reference_id": "1", "name": "\\t (Alpha) \\n", "nasa_jpl_url": "u1",
       "absolute_magnitude_h": 20.5, "is_potentially_hazardous_asteroid": true, "is_sentry_object": false,
       "estimated_diameter": {"meters": {"estimated_diameter_min": 100, "estimated_diameter_max": "250.5"}},
       "close_approach_data": [
         {"close_approach_date": "2024-03-10", "epoch_date_close_approach": 1710028800000, "orbiting_body": "Earth",
          "relative_velocity": {"kilometers_per_hour": "45,000.5"},
          "miss_distance": {"kilometers": "1,250,000.25", "astronomical": "0.008", "lunar": "3.25"}},
         {"close_approach_date": "2024-03-11", "orbiting_body": "Mars",
          "relative_velocity": {"kilometers_per_hour": 30000}, "miss_distance": {"kilometers": 500}}]},
      {"id": "2", "close_approach_data": [{"close_approach_date": "2024-03-10"}]},
      {"id": "3", "absolute_magnitude_h": null, "is_potentially_hazardous_asteroid": null,
       "close_approach_data": [{"close_approach_date": "2024-03-10", "orbiting_body": null}]},
      {"id": "4", "name": "No approaches", "close_approach_data": []},
      {"id": "5", "close_approach_data": [{"close_approach_date": ""}]}]}}"""
    fetches = spark.createDataFrame(
        [(1, "2024-03-10", "s", "2024-03-10 01:00:00", 200, "u", body)],
        "doc_id long, run_date string, segment string, fetched_at string, http_status int, request_url string, body string",
    ).select(
        "doc_id", F.to_date("run_date").alias("run_date"), "segment",
        F.to_timestamp("fetched_at").alias("fetched_at"), "http_status", "request_url", "body",
    )
    rows = FL.flatten_feed(fetches).orderBy("neo_id", "observation_date").collect()
    got = [(r.neo_id, r.name, str(r.observation_date), r.absolute_magnitude_h, r.is_potentially_hazardous,
            r.relative_velocity_kmh, r.miss_distance_km, r.miss_distance_lunar, r.orbiting_body) for r in rows]
    assert got == [
        ("1", "(Alpha)", "2024-03-10", 20.5, True, 45000.5, 1250000.25, 3.25, "Earth"),
        ("1", "(Alpha)", "2024-03-11", 20.5, True, 30000.0, 500.0, 0.0, "Mars"),
        ("2", "", "2024-03-10", 0.0, False, 0.0, 0.0, 0.0, "Earth"),
        ("3", "", "2024-03-10", None, None, 0.0, 0.0, 0.0, None),
        ("5", "", "None", 0.0, False, 0.0, 0.0, 0.0, "Earth"),
    ]
    skipped = FL.skipped_objects(fetches).collect()
    assert [(r.neo_id, r.name) for r in skipped] == [("4", "No approaches")]


@pytest.mark.parametrize(
    "change",
    [
        '"name": null,',
        '"estimated_diameter": null,',
        '"estimated_diameter": {"meters": null},',
        '"estimated_diameter": {"meters": {"estimated_diameter_min": "1,0"}},',
    ],
)
def test_failing_object_fails_document(spark, change):
    body = '{"near_earth_objects": {"2024-03-10": [{"id": "9", %s "close_approach_data": []}]}}' % change
    df = spark.createDataFrame([(body,)], "body string")
    v = D.with_parsed(df).select(D.verdict(F.lit(200), F.col("doc")).alias("v")).first().v
    assert v == "failed"


@pytest.mark.parametrize(
    "body, expected",
    [
        ('{"near_earth_objects": {}}', "empty"),
        ('{"element_count": 3}', "empty"),
        ('{"near_earth_objects": null}', "failed"),
        ('{"near_earth_objects": {"2024-01-01": null}}', "failed"),
        ('{"near_earth_objects": {"2024-01-01": [{"close_approach_data": [{"close_approach_date": "2024-02-30"}]}]}}', "failed"),
        ('{"near_earth_objects": {"2024-01-01": [{"close_approach_data": [{"miss_distance": {"lunar": "1,000.5"}}]}]}}', "failed"),
        ('{"near_earth_objects": {"2024-01-01": [{"close_approach_data": [{"relative_velocity": {"kilometers_per_hour": "fast"}}]}]}}', "failed"),
        ('{"near_earth_objects": {"2024-01-01": [{"close_approach_data": [{"relative_velocity": {"kilometers_per_hour": "NaN"}}]}]}}', "failed"),
        ('{"near_earth_objects": {"2024-01-01": [{"close_approach_data": [{"relative_velocity": {"kilometers_per_hour": "1,5e3"}}]}]}}', "ok"),
        ('{"near_earth_objects": {"2024-01-01": [{"close_approach_data": null}]}}', "empty"),
        ('{"near_earth_objects": {"2024-01-01": [{"close_approach_data": [{}]}]}', "invalid_json"),
        ('{"near_earth_objects": {}} trailing', "invalid_json"),
        ('{"near_earth_objects": {}} {"near_earth_objects": {}}', "invalid_json"),
        ('{"near_earth_objects": {}}, {"near_earth_objects": {}}', "invalid_json"),
        ("   ", "invalid_json"),
        ('  {"near_earth_objects": {}}\n', "empty"),
        ("<html>busy</html>", "invalid_json"),
    ],
)
def test_verdict_rules(spark, body, expected):
    df = spark.createDataFrame([(body,)], "body string")
    v = D.with_parsed(df).select(D.verdict(F.lit(200), F.col("doc")).alias("v")).first().v
    assert v == expected
    assert M.verdict(200, body) == expected or expected == "invalid_json"
