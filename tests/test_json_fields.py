"""Column expressions against Python's own string, number and date handling."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import feed_model
from perigee.functions import json_fields as J
from perigee.operators import documents
from perigee.operators.census import declared_count

WHITESPACE = [chr(c) for c in range(0x3001) if chr(c).isspace()]
NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

padded = st.builds(
    lambda a, b, c: a + b + c,
    st.text(st.sampled_from(WHITESPACE), max_size=4),
    st.text(max_size=8),
    st.text(st.sampled_from(WHITESPACE), max_size=4),
)
numerals = st.one_of(
    st.from_regex(NUMERAL, fullmatch=True),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.sampled_from(["NaN", "Infinity", "-inf", "1_000", "0x1p3", "1d", " 5", "1,5", "", ".", "e5"]),
)
dates = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(dt.date.isoformat),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True),
    st.sampled_from(["2024-02-30", "2024-1-5", "2024/03/05", "yesterday", " 2024-01-05"]),
)


def expected_number(text):
    return float(text) if NUMERAL.fullmatch(text) else None


def expected_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(padded, min_size=1, max_size=30), st.lists(numerals, min_size=1, max_size=30),
       st.lists(dates, min_size=1, max_size=30))
def test_cleaning_matches_python(spark, names, numbers, day_texts):
    rows = [(json.dumps({"name": n}),) for n in names]
    df = spark.createDataFrame(rows, "body string").select(F.parse_json("body").alias("v"))
    got = [r[0] for r in df.select(J.strip(J.as_text(J.field(F.col("v"), "name")))).collect()]
    assert got == [n.strip() for n in names]

    rows = [(json.dumps({"x": t}),) for t in numbers]
    df = spark.createDataFrame(rows, "body string").select(F.parse_json("body").alias("v"))
    got = [r[0] for r in df.select(J.to_number(J.field(F.col("v"), "x"))).collect()]
    assert got == [expected_number(t) for t in numbers]

    rows = [(json.dumps({"d": t}),) for t in day_texts]
    df = spark.createDataFrame(rows, "body string").select(F.parse_json("body").alias("v"))
    got = [r[0] for r in df.select(J.to_date(J.field(F.col("v"), "d"))).collect()]
    assert got == [expected_date(t) for t in day_texts]


def test_numbers_given_as_json_numbers(spark):
    df = spark.createDataFrame([('{"a": 35.286945187256634, "b": 1e5, "c": -0.5, "d": null, "e": true}',)], "body string")
    v = df.select(F.parse_json("body").alias("v")).select(
        *[J.to_number(J.field(F.col("v"), k)).alias(k) for k in "abcdef"]
    ).first()
    assert (v.a, v.b, v.c, v.d, v.e, v.f) == (35.286945187256634, 100000.0, -0.5, None, None, 0.0)


def test_text_after_the_value_is_no_document(spark):
    bodies = ['{"near_earth_objects": {}}], junk', '{"a": 1}]', '{"a": 1} {"b": 2}', "1, 2", "", '{"a": 1}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    good = rows.select("i", J.parse_document(F.col("body")).alias("doc")).where("doc is not null")
    assert [r.i for r in good.select("i").collect()] == [5]


def test_a_document_too_large_to_load_stops_with_its_size(spark):
    # 13 texts of 11 MB each: valid JSON, but more than one value of the parsed form can hold.
    rows = spark.range(1).select(F.concat(F.lit("["), F.repeat(F.concat(F.lit('"'), F.repeat(F.lit("a"), F.lit(11_000_000)), F.lit('",')), F.lit(13)), F.lit("0]")).alias("body"))
    with pytest.raises(Exception, match="too large to load: 143000"):
        rows.select(J.parse_document(F.col("body")).isNull()).collect()
    cut_off = rows.select(F.expr("substring(body, 1, 20000000)").alias("body"))
    assert cut_off.select(J.parse_document(F.col("body")).isNull()).first()[0]


def test_the_last_of_repeated_keys_counts(spark):
    rows = spark.createDataFrame([('{"a": 1, "a": 2}',)], "body string")
    assert rows.select(J.as_text(J.field(J.parse_document(F.col("body")), "a"))).first()[0] == "2"


def test_declared_counts_are_whole_json_numbers(spark):
    declared = ["12", "12.0", "5.7", '"12"', "null", "true", "0"]
    rows = spark.createDataFrame([(i, f'{{"element_count": {d}}}') for i, d in enumerate(declared)] + [(9, "{}")], "i int, body string")
    got = rows.select("i", J.parse_document(F.col("body")).alias("doc")).select("i", declared_count()).orderBy("i").collect()
    assert [r[1] for r in got] == [12, 12, None, None, None, None, 0, 0]


def test_literals_for_non_finite_numbers_are_json(spark):
    valid = ['{"near_earth_objects": {}, "x": NaN}', "[-Infinity, Infinity]", '{"a": "NaN \\" NaN", "b": NaN}', "NaN", '"Infinity"', '{"NaN": -1}']
    broken = ['{"a": -NaN}', '{"a": 1NaN}', '{"a": NaN5}', '{"a": nan}', "[1, NaN", '{"a": 1-Infinity}', "[NaN NaN]"]
    table = spark.createDataFrame([(b,) for b in valid + broken], "body string")
    row = table.select("body", J.parse_document(F.col("body")).alias("doc")).select("body", F.col("doc").isNotNull(), J.as_text(J.field(F.col("doc"), "a")))
    got = {r[0]: r[1:] for r in row.collect()}
    assert [got[b][0] for b in valid] == [True] * len(valid) and not any(got[b][0] for b in broken)
    assert got[valid[2]][1] == 'NaN " NaN'  # text stays as written


def test_a_document_with_such_a_literal_is_judged_by_its_content(spark):
    # Made-up documents: the literal is harmless in an unused field and breaks a measured one.
    template = '{"near_earth_objects": {"2024-01-01": [{"id": "1", "x": %s, "estimated_diameter": {"meters": {"estimated_diameter_min": %s}}, "close_approach_data": [{}]}]}}'
    bodies = {"ok": template % ("NaN", "1"), "failed": template % ("1", "NaN"), "empty": '{"near_earth_objects": {}, "x": NaN}'}
    rows = documents.with_parsed(spark.createDataFrame([(k, b) for k, b in bodies.items()], "expected string, body string"))
    for r in rows.select("expected", "body", documents.verdict(F.lit(200), F.col("doc")).alias("verdict")).collect():
        assert r.verdict == r.expected == feed_model.verdict(200, r.body)
