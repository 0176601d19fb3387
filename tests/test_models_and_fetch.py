"""Hazard classifier (held-out quality), volume anomalies (brute force) and the feed fetcher."""

from __future__ import annotations

import datetime as dt
import io
import urllib.error
import urllib.parse

import pandas as pd

from perigee.operators import anomaly, hazard_model
from perigee.sources import feed_api, tables


def test_hazard_classifier_beats_base_rate(spark, root):
    features = hazard_model.object_features(tables.observations(spark, f"{root}/sf0.01"))
    fitted = hazard_model.fit(features)
    assert fitted.held_out_auc > 0.9
    assert fitted.held_out_accuracy >= fitted.base_rate_accuracy
    scored = hazard_model.score(fitted, features)
    assert scored.count() == features.count()
    assert scored.where("hazard_probability < 0 OR hazard_probability > 1").count() == 0


def brute_force_anomalies(obs: pd.DataFrame, window=28, threshold=3.0, min_history=7):
    obs = obs[obs["observation_date"].notna()]
    days = obs.groupby("observation_date").agg(
        total=("neo_id", "size"),
        share=("is_potentially_hazardous", lambda s: s.astype("float").fillna(0.0).mean()),
    )
    out = {}
    for d, row in days.iterrows():
        hist = days[(days.index >= d - dt.timedelta(days=window)) & (days.index < d)]
        if len(hist) < min_history:
            out[d] = None
            continue
        flags = []
        for value, series in ((row.total, hist.total), (row.share, hist.share)):
            std = series.std(ddof=1)
            z = (value - series.mean()) / std if std > 0 else (0.0 if value == series.mean() else None)
            flags.append(z is None or abs(z) > threshold)
        out[d] = any(flags)
    return out


def test_volume_anomalies_match_brute_force(spark, root):
    obs = tables.observations(spark, f"{root}/sf0.01")
    got = {r.observation_date: r.is_anomaly for r in anomaly.volume_anomaly_days(obs).collect()}
    pdf = obs.select("observation_date", "neo_id", "is_potentially_hazardous").toPandas()
    assert got == brute_force_anomalies(pdf)


# Made-up answers: a day that succeeds on the second try, one that keeps failing for
# three tries, and one the service never answered.
BUSY, GOOD = (503, "busy"), (200, '{"element_count": 0}')
ANSWERS = {dt.date(2024, 1, 1): [BUSY, GOOD], dt.date(2024, 1, 2): [BUSY, BUSY, BUSY, GOOD], dt.date(2024, 1, 3): []}


class Response(io.BytesIO):
    status = 200


def test_fetcher_retries_and_masks_the_key(monkeypatch):
    waiting = {day.isoformat(): list(answers) for day, answers in ANSWERS.items()}

    def answer(url, timeout):
        assert timeout == 7
        queue = waiting[urllib.parse.parse_qs(urllib.parse.urlsplit(url).query)["start_date"][0]]
        if not queue:
            raise ConnectionResetError
        status, body = queue.pop(0)
        if status != 200:
            raise urllib.error.HTTPError(url, status, body, None, io.BytesIO(body.encode()))
        return Response(body.encode())

    monkeypatch.setattr("urllib.request.urlopen", answer)
    reader = feed_api.FeedReader({
        "start": "2024-01-01", "end": "2024-01-03", "segments": "s", "url": "https://feed.invalid/v1",
        "timeout": "7", "pause_seconds": "0", "api_key": "SECRET-made-up-key"})
    rows = sorted((row for part in reader.partitions() for row in reader.read(part)), key=lambda r: r[0])
    assert [(status, attempts) for _, _, _, status, _, _, attempts in rows] == [(200, 2), (503, 3), (599, 3)]
    assert rows[0][5] == GOOD[1]
    assert all("SECRET" not in row[4] and "api_key=***" in row[4] for row in rows)


def test_recorded_fetches_give_the_same_answers(spark):
    rows = [(10 * day.day + n, day, segment, dt.datetime(2024, 2, 1, n), status, "url", body)
            for day, answers in ANSWERS.items() for segment in ("s", None) for n, (status, body) in enumerate(answers)]
    rows = [(i, *row[1:]) for i, row in enumerate(rows)]
    fetches = spark.createDataFrame(
        [*rows, *rows[:3]],
        "doc_id long, run_date date, segment string, fetched_at timestamp, http_status int, request_url string, body string")
    got = feed_api.recorded_answers(fetches, dt.date(2024, 1, 1), dt.date(2024, 1, 3)).collect()
    assert sorted((r.run_date.day, r.segment or "", r.http_status, r.body, r.attempts) for r in got) == [
        (day, segment, *answer) for day, answer in
        ((1, (200, GOOD[1], 2)), (2, (503, "busy", 3)), (3, (None, None, 0))) for segment in ("", "s")]
    assert feed_api.recorded_answers(fetches.limit(0), dt.date(2024, 1, 1), dt.date(2024, 1, 3)).count() == 0
