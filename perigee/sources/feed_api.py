"""Fetching the feed for a range of days, as a Spark Python data source.

``spark.read.format("neo_feed")`` yields one row per (run_date, segment): the
final response after bounded retries. Days are split into at most
``max_parallel`` input partitions, so fetching runs on the executors while the
number of concurrent requests stays within the service's rate limit. Each
request carries a timeout; a non-200 answer or a transport error is retried
with a growing pause, up to ``retries`` extra attempts, and the last answer is
returned with its status and attempt count, so downstream validation marks it
as an error response rather than losing the day. The API key never appears in
the stored request URL.

``recorded_answers`` applies the same rule to fetches that were recorded
earlier, where the service can't or needn't be asked again.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from perigee.operators.documents import DOCUMENT_KEY, one_copy_each
from perigee.plans.sizing import broadcast_if_small
from perigee.plans.workspace import cut_lineage

FEED_SCHEMA = (
    "run_date DATE, segment STRING, fetched_at TIMESTAMP, http_status INT, "
    "request_url STRING, body STRING, attempts INT"
)
RETRIES = 2


class DaysPartition(InputPartition):
    def __init__(self, days: list[str], segments: list[str]):
        super().__init__(None)
        self.days = days
        self.segments = segments


def mask_key(url: str) -> str:
    parts = urllib.parse.urlsplit(url)
    query = [(k, "***" if k == "api_key" else v) for k, v in urllib.parse.parse_qsl(parts.query)]
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query, safe="*")))


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.segments = [s for s in options.get("segments", "").split(",") if s] or [""]
        self.url = options.get("url", "")
        if not self.url:
            raise ValueError("the feed endpoint is needed as option 'url'")
        self.api_key = options.get("api_key", "DEMO_KEY")
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", RETRIES))
        self.pause = float(options.get("pause_seconds", "5"))
        self.max_parallel = int(options.get("max_parallel", "4"))

    def partitions(self):
        days = [(self.start + dt.timedelta(days=i)).isoformat() for i in range((self.end - self.start).days + 1)]
        n = max(1, min(self.max_parallel, len(days)))
        return [DaysPartition(days[i::n], self.segments) for i in range(n)]

    def request_url(self, day: str, segment: str) -> str:
        params = {"start_date": day, "end_date": day, "api_key": self.api_key}
        if segment:
            params["segment"] = segment
        return f"{self.url}?{urllib.parse.urlencode(params)}"

    def _answers(self, day: str, segment: str):
        url = self.request_url(day, segment)
        while True:
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    yield resp.status, resp.read().decode("utf-8"), dt.datetime.now(dt.timezone.utc)
            except urllib.error.HTTPError as err:
                yield err.code, err.read().decode("utf-8", "replace"), dt.datetime.now(dt.timezone.utc)
            except (OSError, http.client.HTTPException) as err:
                yield 599, f"transport error: {type(err).__name__}", dt.datetime.now(dt.timezone.utc)

    def read(self, partition: DaysPartition):
        for day in partition.days:
            for segment in partition.segments:
                answers = self._answers(day, segment)
                for attempt in range(1, self.retries + 2):
                    status, body, fetched_at = next(answers)
                    if status == 200 or attempt == self.retries + 1:
                        break
                    time.sleep(self.pause * attempt)
                yield (
                    dt.date.fromisoformat(day), segment or None, fetched_at, int(status),
                    mask_key(self.request_url(day, segment)), body, attempt,
                )


class FeedDataSource(DataSource):
    """``format("neo_feed")``: options start, end, url (required), segments, api_key, timeout,
    retries, pause_seconds, max_parallel."""

    @classmethod
    def name(cls) -> str:
        return "neo_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(FeedDataSource)


def recorded_answers(fetches: DataFrame, start: dt.date, end: dt.date, retries: int = RETRIES) -> DataFrame:
    """What fetching the days [start, end] gave, judged from the recorded fetches.

    One row per day and segment: of the first ``retries`` + 1 fetches, in the order of their
    times, the first with status 200, else the last. ``attempts`` says which it was. A day
    without any fetch has 0 attempts and neither status nor body. Rows delivered twice are
    one fetch.

    The choice is made on keys and times alone; bodies are only picked, not shuffled.
    """
    fetches = fetches.where(F.col("run_date").between(F.lit(start), F.lit(end)))
    each = fetches.groupBy("doc_id", *DOCUMENT_KEY, "fetched_at", "http_status").agg(F.count(F.lit(1)).alias("copies"))
    in_order = Window.partitionBy(*DOCUMENT_KEY).orderBy("fetched_at", "doc_id")
    tried = each.withColumn("attempts", F.row_number().over(in_order)).where(F.col("attempts") <= retries + 1)
    answer = F.struct("attempts", "doc_id")
    chosen = cut_lineage(
        tried.groupBy(*DOCUMENT_KEY)
        .agg(F.coalesce(F.min(F.when(F.col("http_status") == 200, answer)), F.max(answer)).alias("answer"))
        .select(*DOCUMENT_KEY, "answer.doc_id", "answer.attempts"))
    columns = [*DOCUMENT_KEY, "fetched_at", "http_status", "request_url", "body", "attempts"]
    answered = one_copy_each(fetches).join(
        broadcast_if_small(chosen.select("doc_id", "attempts")), "doc_id").select(*columns)
    days = chosen.select("segment").distinct().select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date"), "segment")
    silent = days.join(chosen, (days["run_date"] == chosen["run_date"]) & days["segment"].eqNullSafe(chosen["segment"]),
                       "left_anti").withColumn("attempts", F.lit(0))
    return answered.unionByName(silent, allowMissingColumns=True)
