"""Merged and similar films, and drift of appointments, against SQL and on rows made up for the tests."""

import datetime as dt
import os

import pytest
from tidemark.plans import appointments as A


def test_drift_of_a_value_new_in_a_month(spark):
    from pyspark.sql import functions as F

    months = [dt.date(2025, m, 1) for m in (1, 2, 4)]
    rows = [(months[0], 1)] * 4 + [(months[1], 1), (months[1], 5)] + [(months[2], None)]
    found = A.drift(spark.createDataFrame(rows, "month date, x int"), "month", {"x": F.col("x")}).collect()
    assert sorted(tuple(r) for r in found) == [(months[1], "x", 2, 4, 0.5), (months[2], "x", 1, 6, 1.0)]
