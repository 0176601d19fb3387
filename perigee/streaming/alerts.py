"""One alert for each hazardous approach, as soon as a fetch first reports it.

The stream keeps one entry of state per approach (object and date): whether it was alerted.
The first micro-batch that reports an approach gives its alert, from the oldest of the fetches in
it; later fetches, repeated deliveries and replays find the entry and give nothing. Alerts are
appended to a table that records which micro-batch wrote which files, so a batch repeated after
a stop does not write them twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from perigee.operators import documents as D
from perigee.operators.flatten import flatten_documents

ALERT_SCHEMA = "neo_id STRING, observation_date DATE, first_doc_id BIGINT, alerted_at TIMESTAMP, miss_distance_km DOUBLE"


def hazardous_reports(fetches: DataFrame) -> DataFrame:
    """Flattened rows of every loadable fetch that report a hazardous approach, superseded fetches included.

    Columns: neo_id, observation_date, fetched_at, doc_id, miss_distance_km (NULL where the feed omitted it).
    """
    received = fetches.where(F.col("http_status") == 200).select(*D.DOCUMENT_KEY, "doc_id", "fetched_at", "body")
    rows = flatten_documents(D.with_verdicts(received), keep=["doc_id", "fetched_at"])
    known = F.when(F.col("miss_distance_km") > 0, F.col("miss_distance_km"))
    return rows.where("is_potentially_hazardous AND neo_id IS NOT NULL AND observation_date IS NOT NULL").select(
        "neo_id", "observation_date", "fetched_at", "doc_id", known.alias("miss_distance_km"))


def alert_once(key: tuple, reports: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The alert for an approach's first fetch, unless there was one before."""
    if state.exists:
        return
    first = None
    for part in reports:
        for fetched_at, doc_id, km in zip(part["fetched_at"], part["doc_id"], part["miss_distance_km"]):
            found = (fetched_at, doc_id, float("inf") if pd.isna(km) else km)
            first = min(first or found, found)
    if first is not None:
        state.update((first[1],))
        yield pd.DataFrame({"neo_id": [key[0]], "observation_date": [key[1]], "first_doc_id": [first[1]],
                            "alerted_at": [first[0]], "miss_distance_km": [None if first[2] == float("inf") else first[2]]})


def start_hazard_alerts(stream: DataFrame, root: str, every: str | None = None) -> StreamingQuery:
    """Append alerts under ``root`` as fetches arrive, in order of ``fetched_at``.

    With ``every`` (such as "5 minutes") the stream keeps running on that trigger; without it, it reads
    what is there and stops. Started again with the same ``root``, it resumes where it stopped.
    """
    alerts = hazardous_reports(stream).groupBy("neo_id", "observation_date").applyInPandasWithState(
        alert_once, ALERT_SCHEMA, "first_doc_id BIGINT", "append", GroupStateTimeout.NoTimeout)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start(f"{root}/alerts")


def run_hazard_alerts(stream: DataFrame, root: str) -> None:
    """Give the alerts for every fetch available now and stop."""
    start_hazard_alerts(stream, root).awaitTermination()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts")
