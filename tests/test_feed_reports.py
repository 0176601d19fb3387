"""Census, skipped objects, off-day approaches, missing documents and rejects against the model."""

from __future__ import annotations

import pytest

import feed_model as M
from row_compare import bag, fetch_rows
from perigee.operators import census, flatten

FOLDERS = ["sf0.01", "odd"]


def load(spark, root, folder):
    path = f"{root}/{folder}"
    return fetch_rows(spark, path), spark.read.parquet(f"{path}/feed_documents.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_census(spark, root, folder):
    rows, df = load(spark, root, folder)
    assert bag(census.feed_census(df).collect()) == bag(M.census(rows))


@pytest.mark.parametrize("folder", FOLDERS)
def test_census_mismatch(spark, root, folder):
    rows, df = load(spark, root, folder)
    assert bag(census.census_mismatch(df).collect()) == bag(M.census_mismatch(rows))


@pytest.mark.parametrize("folder", FOLDERS)
def test_skipped_objects(spark, root, folder):
    rows, df = load(spark, root, folder)
    assert bag(flatten.skipped_objects(df).collect()) == bag(M.skipped(rows))


@pytest.mark.parametrize("folder", FOLDERS)
def test_off_day_approaches(spark, root, folder):
    rows, df = load(spark, root, folder)
    assert bag(flatten.off_day_approaches(df).collect()) == bag(M.off_day(rows))


@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_documents(spark, root, folder):
    rows, df = load(spark, root, folder)
    dates = sorted({r["run_date"] for r in rows})
    got = census.missing_documents(df, dates[0], dates[-1]).collect()
    assert bag(got) == bag(M.missing(rows, dates[0], dates[-1]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_bad_objects(spark, root, folder):
    rows, df = load(spark, root, folder)
    rejects, kept = flatten.reject_bad_objects(df)
    expected_rejects, expected_kept = M.rejects(rows)
    assert bag(rejects.drop("reason").collect()) == bag(expected_rejects)
    assert rejects.where("reason IS NULL").count() == 0
    assert bag(kept.collect(), flatten.FLAT_COLUMNS) == bag(expected_kept, flatten.FLAT_COLUMNS)
