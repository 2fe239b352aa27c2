"""Hours of ratings that are published once, when complete. The ratings are made up for the tests."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from tidemark.streaming.final_windows import run_final_hourly_means

SCHEMA = "user_id long, film_id long, rating double, rated_at timestamp_ntz, received_at timestamp_ntz, channel string"
DAY = dt.datetime(2025, 3, 1)


def rating(user, rated, received, stars=4.0):
    """A rating made and received at these hours of the day."""
    return (user, 1, stars, DAY + dt.timedelta(hours=rated), DAY + dt.timedelta(hours=received), None)


def hours(df):
    return {(r.window_start - DAY).total_seconds() / 3600: (r.n_ratings, r.closed_by) for r in df.collect()}


@pytest.fixture
def arrive(spark, scratch):
    """Add a file of ratings to the source; call it with none to get the source."""

    def add(*rows):
        folder = os.path.join(scratch, "source")
        if rows:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        return folder

    return add


def test_an_hour_closes_seven_hours_after_its_start(spark, scratch, arrive):
    target = os.path.join(scratch, "out")
    source = arrive(rating(1, 0, 0), rating(2, 0.5, 1), rating(3, 1, 6.999))
    assert hours(run_final_hourly_means(spark, source, target, ended=False)) == {}
    # Received at seven o'clock sharp; the one made at one o'clock is still on time.
    arrive(rating(4, 1, 7), rating(4, 1, 7))
    assert hours(run_final_hourly_means(spark, source, target, ended=False)) == {0: (2, "stream")}
    arrive(rating(5, 1, 7), rating(6, 7, 7.5))
    assert hours(run_final_hourly_means(spark, source, target, ended=False)) == {0: (2, "stream")}
    assert hours(run_final_hourly_means(spark, source, target)) == {0: (2, "stream"), 1: (3, "end"), 7: (1, "end")}
    # After the end, nothing is counted or written again.
    arrive(rating(7, 30, 30))
    assert hours(run_final_hourly_means(spark, source, target)) == {0: (2, "stream"), 1: (3, "end"), 7: (1, "end")}


def test_late_and_invalid_ratings_close_nothing(spark, scratch, arrive):
    source = arrive(rating(1, 0, 0), rating(2, 1, 20), rating(3, 20, 20, 0.0), rating(4, 20, 20, None))
    assert hours(run_final_hourly_means(spark, source, os.path.join(scratch, "out"))) == {0: (1, "end")}


def test_growing_folders_resume(spark, scratch, arrive):
    from tidemark.session import resume_dir

    seen = defaultdict(set)
    for user in (1, 2):
        source = arrive(rating(user, 0, 0))
        for grows in (True, False):
            seen[grows].add(resume_dir(spark, "job", source, grows))
    assert len(seen[True]) == 1 and len(seen[False]) == 2
