"""Hand-made load scenarios, and plan checks on flattening."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from perigee.operators import flatten as FL
from perigee.plans import layout, load
from perigee.sources import tables

D10, D11 = dt.date(2024, 3, 10), dt.date(2024, 3, 11)

# A made-up feed document: absent keys, explicit nulls, padded names, commas,
# an off-day approach, an empty date and an object without approaches.
EDGE = """{"element_count": 5, "near_earth_objects": {"2024-03-10": [
  {"id": "1", "neo_reference_id": "1", "name": "\\t (Alpha) \\n", "absolute_magnitude_h": 20.5,
   "is_potentially_hazardous_asteroid": true, "is_sentry_object": false,
   "estimated_diameter": {"meters": {"estimated_diameter_min": 100, "estimated_diameter_max": "250.5"}},
   "close_approach_data": [
     {"close_approach_date": "2024-03-10", "orbiting_body": "Earth",
      "relative_velocity": {"kilometers_per_hour": "45,000.5"},
      "miss_distance": {"kilometers": "1,250,000.25", "astronomical": "0.008", "lunar": "3.25"}},
     {"close_approach_date": "2024-03-11", "orbiting_body": "Mars",
      "relative_velocity": {"kilometers_per_hour": 30000}, "miss_distance": {"kilometers": 500}}]},
  {"id": "2", "close_approach_data": [{"close_approach_date": "2024-03-10"}]},
  {"id": "3", "absolute_magnitude_h": null, "is_potentially_hazardous_asteroid": null,
   "close_approach_data": [{"close_approach_date": "2024-03-10", "orbiting_body": null}]},
  {"id": "4", "name": "No approaches", "close_approach_data": []},
  {"id": "5", "close_approach_data": [{"close_approach_date": ""}]}]}}"""
EMPTY = '{"element_count": 0, "near_earth_objects": {}}'
ONE_OFF_DAY = '{"near_earth_objects": {"2024-03-10": [{"id": "7", "close_approach_data": [{"close_approach_date": "2024-03-11"}]}]}}'
ONE_ON_DAY = '{"near_earth_objects": {"2024-03-11": [{"id": "8", "close_approach_data": [{"close_approach_date": "2024-03-11"}]}]}}'


def fetches(spark, docs):
    rows = [(i, day, "s", dt.datetime(2024, 3, 12, i), 200, "u", body) for i, (day, body) in enumerate(docs)]
    return spark.createDataFrame(
        rows, "doc_id long, run_date date, segment string, fetched_at timestamp, http_status int, request_url string, body string"
    )


def start_table(spark):
    rows = []
    for i, day in enumerate([D10, D10, D11, D11]):
        row = {c: None for c in tables.OBSERVATION_COLUMNS}
        row.update(neo_id=f"old{i}", name="", observation_date=day, miss_distance_km=1.0 + i)
        rows.append(row)
    store = tempfile.mkdtemp(prefix="perigee-test-scenario-")
    load.copy_table(spark.createDataFrame(rows, tables.OBSERVATION_SCHEMA), store)
    return store


def counts(spark, store):
    df = layout.read_table(spark, store)
    return tuple(df.where(cond).count() for cond in (
        F.col("observation_date") == F.lit(D10), F.col("observation_date") == F.lit(D11),
        F.col("observation_date").isNull()))


def test_flatten_parses_once_without_python(spark, root):
    df = FL.flatten_feed(tables.feed_documents(spark, f"{root}/sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # One parse per branch of the current-document union (single and repeated deliveries).
    assert plan.count("parseJson") <= 2
