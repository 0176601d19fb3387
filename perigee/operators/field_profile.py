"""Which fields occur in the feed, at any depth, and with which JSON types.

SQL expressions reach only as deep as they are written, so documents are walked in Python, one
at a time and within the task that read them. Only a few counts per document go on.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.operators import documents as D

#: Member of the root whose keys are dates, not names.
DATE_LISTS = "near_earth_objects"
JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
COUNTS = "run_date date, path string, json_type string, n bigint"


def field_counts(document) -> Counter:
    """How often every (path, JSON type) occurs in a parsed document; the root itself is not listed."""
    counts, waiting = Counter(), [("", document)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            dates = path == f"/{DATE_LISTS}"
            children = [(f"{path}/*" if dates else f"{path}/{key}", child) for key, child in value.items()]
        else:
            inner = f"{path}/[]"
            children = [(inner, child) for child in value]
        for child_path, child in children:
            counts[child_path, JSON_TYPES[type(child)]] += 1
            if isinstance(child, dict | list):
                waiting.append((child_path, child))
    return counts


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run_date, body in zip(*batch.columns):
            try:
                document = json.loads(body.as_py())
            except ValueError:
                continue
            if isinstance(document, dict | list):
                found = field_counts(document)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run_date.as_py()] * len(found), pa.date32()), pa.array([p for p, _ in found], pa.string()),
                     pa.array([t for _, t in found], pa.string()), pa.array(found.values(), pa.int64())],
                    ["run_date", "path", "json_type", "n"])


def feed_field_profile(fetches: DataFrame) -> DataFrame:
    """One row per path and JSON type found in current documents.

    A path has '/' and the key for every object member and '/[]' for array elements; date keys are
    '*'. Of repeated keys the last counts. Documents that are not JSON are left out.

    Columns: path, json_type, n_values, n_documents, first_run_date, last_run_date.
    """
    found = D.current_documents(fetches).select("run_date", "body").mapInArrow(_profiled, COUNTS)
    return found.groupBy("path", "json_type").agg(
        F.sum("n").alias("n_values"),
        F.count(F.lit(1)).alias("n_documents"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )
