"""Counts per period from stored monthly summaries."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest

from minery.operators import activity
from minery.plans import catalog


def _utc_day(seconds: int) -> str:
    return str((datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)).date())


@pytest.fixture(scope="module")
def exact(spark, sf001) -> dict:
    """Rows, users and movies of every period, counted by hand."""
    found: dict = {}
    for r in spark.read.parquet(f"{sf001}/movie_ratings.parquet").selectExpr("user_id", "movie_id", "unix_seconds(rated_at) AS s").toLocalIterator():
        day = _utc_day(r["s"])
        for period in (day[:7], day[:4], "all"):
            rows, users, movies = found.setdefault(period, [0, set(), set()])
            found[period][0] = rows + 1
            users.add(r["user_id"])
            movies.add(r["movie_id"])
    return {period: (rows, len(users), len(movies)) for period, (rows, users, movies) in found.items()}


def _assert_close(rows: list, exact: dict) -> None:
    assert {r[0]: r[1] for r in rows} == {period: counts[0] for period, counts in exact.items()}
    for period, _, users, movies in rows:
        for estimate, true in zip((users, movies), exact[period][1:]):
            assert abs(estimate - true) <= max(2, 0.05 * true)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_periods_are_utc_and_close_to_exact(spark, sf001, exact, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _assert_close(catalog.rating_activity_by_period(spark, sf001).collect(), exact)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_new_rows_join_a_stored_summary(spark, sf001, exact, tmp_path):
    ratings = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    early = "rated_at < '2009-06-15'"
    parts = [activity.summarize_months(ratings.where(c), "rated_at", ["user_id", "movie_id"]) for c in (early, f"NOT {early}")]
    parts[0].write.parquet(str(tmp_path / "months"))
    merged = activity.merge_months(spark.read.parquet(str(tmp_path / "months")), parts[1])
    assert merged.count() == parts[0].unionByName(parts[1]).select("month").distinct().count()
    _assert_close(activity.count_periods(merged).collect(), exact)


def test_no_rows_have_no_periods(spark):
    none = spark.createDataFrame([], "rated_at timestamp, user_id long")
    assert activity.count_periods(activity.summarize_months(none, "rated_at", ["user_id"])).count() == 0
