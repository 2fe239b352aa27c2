"""Property tests on generated rows (few examples each: every one runs Spark jobs)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import curves
from tidemark.operators.ranking import with_positions

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10**6)), min_size=1, max_size=300, unique=True))
def test_positions_follow_the_sorted_order(spark, rows):
    df = spark.createDataFrame(rows, "a long, b long")
    got = [(r.a, r.b) for r in with_positions(df, [F.col("a"), F.col("b")], F.col("a"), buckets=3).orderBy("position").collect()]
    assert got == sorted(rows)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-3, 3), st.integers(0, 1)), min_size=1, max_size=200))
def test_roc_is_monotone_and_area_matches_pairs(spark, rows):
    df = spark.createDataFrame([(float(s), y) for s, y in rows], "score double, label int")
    pts = [(r.fpr, r.tpr) for r in curves.roc_curve(df).orderBy("point").collect()]
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    assert all(a[0] <= b[0] and a[1] <= b[1] for a, b in zip(pts, pts[1:]))
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    area = curves.area_under_roc(df).first()[0]
    if pos and neg:
        pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert abs(area - pairs / (len(pos) * len(neg))) < 1e-9
