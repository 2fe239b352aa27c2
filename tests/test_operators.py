"""Operators on small made-up rows, including odd ones (ties, one-class input,
empty groups)."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tidemark.functions.keys import split_unit
from tidemark.functions.text import distinct_tokens, parse_day_month_year, parse_iso_utc_stamp
from tidemark.functions.vectors import first_set_position
from tidemark.operators import curves, models, spectral
from tidemark.operators.itemsets import association_rules, frequent_itemsets, mine
from tidemark.operators.ranking import with_positions
from tidemark.operators.spectral import singular_values


def test_first_set_position(spark):
    df = spark.createDataFrame([(0, 0, 1, 0), (0, 1, 1, 0), (0, 0, 0, 0)], "a int, b int, c int, d int")
    assert [r[0] for r in df.select(first_set_position(["a", "b", "c", "d"])).collect()] == [2, 1, -1]


def test_timestamp_and_date_parsing(spark):
    # Made-up day strings, some hand-edited or impossible.
    df = spark.createDataFrame(
        [("2021-03-04T05:06:07Z",), ("2021-03-04 05:06:07",), ("2021-02-30T00:00:00Z",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(parse_iso_utc_stamp(F.col("s"))).collect()]
    assert str(got[0]) == "2021-03-04 05:06:07" and got[1:] == [None, None, None]
    days = spark.createDataFrame([("04-Feb-1989",), ("",), ("31-Feb-1989",), ("04-Foo-1989",), (None,)], "s string")
    got = [r[0] for r in days.select(parse_day_month_year(F.col("s"))).collect()]
    assert str(got[0]) == "1989-02-04" and got[1:] == [None, None, None, None]


def test_tokens(spark):
    df = spark.createDataFrame([("tea  jam tea\t",), ("   ",), ("Bread bread",)], "line string")
    assert [r[0] for r in df.select(distinct_tokens(F.col("line"))).collect()] == [["tea", "jam"], [], ["Bread", "bread"]]


def test_split_unit_matches_md5(spark):
    import hashlib

    df = spark.createDataFrame([(k,) for k in [1, 42, 10**12]], "k long")
    got = [r[0] for r in df.select(split_unit(F.col("k"))).collect()]
    want = [int(hashlib.md5(f"11:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in [1, 42, 10**12]]
    assert got == want


def test_positions_with_ties_in_the_lead_key(spark):
    rows = [(i // 3, i) for i in range(30)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = with_positions(df, [F.col("a"), F.col("b")], F.col("a"), buckets=4).orderBy("position").collect()
    assert [(r.a, r.b) for r in got] == sorted(rows) and [r.position for r in got] == list(range(1, 31))


def _scored(spark, rows):
    return spark.createDataFrame(rows, "score double, label int")


def test_area_with_ties_and_one_class(spark):
    s = _scored(spark, [(2.0, 1), (0.5, 1), (0.5, 0), (-1.0, 0)])
    assert abs(curves.area_under_roc(s).first()[0] - 0.875) < 1e-12
    one = _scored(spark, [(0.3, 1), (0.7, 1)])
    assert [r.recall for r in curves.recall_by_threshold(one).orderBy("threshold").collect()] == [1.0, 0.5]
    roc = [(r.fpr, r.tpr) for r in curves.roc_curve(one).orderBy("point").collect()]
    assert all(f == 0.0 for f, _ in roc[:-1])


def test_binned_area_is_close(spark):
    rng = np.random.default_rng(1)
    rows = [(float(x), int(rng.random() < 1 / (1 + math.exp(-x)))) for x in rng.normal(size=3000)]
    s = _scored(spark, rows)
    exact = curves.area_under_roc(s).first()[0]
    assert abs(curves.binned_area_under_roc(s, bins=100).first()[0] - exact) < 0.01


def test_naive_bayes_parameters(spark):
    df = spark.createDataFrame([(0.0, [2.0, 0.0]), (0.0, [1.0, 1.0]), (1.0, [0.0, 3.0])], "label double, f array<double>")
    model = models.naive_bayes(df.withColumn("features", array_to_vector("f")))
    assert np.allclose(np.exp(model.pi.toArray()), [0.6, 0.4])
    assert np.allclose(np.exp(model.theta.toArray()), [[2 / 3, 1 / 3], [0.2, 0.8]])


@pytest.mark.parametrize("gram_width", [1, 2048])
def test_singular_values(spark, monkeypatch, gram_width):
    monkeypatch.setattr(spectral, "GRAM_WIDTH", gram_width)
    df = spark.createDataFrame([([3.0, 0.0],), ([0.0, 2.0],), ([4.0, 0.0],)], "dense array<double>")
    df = df.select(array_to_vector("dense").alias("features"))
    assert np.allclose(singular_values(df, k=3), [5.0, 2.0, 0.0])
    assert singular_values(df.where("false"), k=2) == [0.0, 0.0]


def test_itemsets_and_rules(spark):
    # Made-up baskets.
    baskets = [["tea", "jam", "bun"], ["tea", "jam", "bun", "egg"], ["tea", "jam"], ["tea", "egg"], ["fig"]]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    model, n = mine(df, 0.4)
    sets = {tuple(r.items): r.freq for r in frequent_itemsets(model).collect()}
    assert len(sets) == 9 and sets[("bun", "jam", "tea")] == 2
    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in association_rules(model, 0.8).collect()}
    assert set(rules) == {
        (("bun",), "jam"), (("bun",), "tea"), (("egg",), "tea"), (("jam",), "tea"),
        (("bun", "jam"), "tea"), (("bun", "tea"), "jam"),
    }
    assert all(c == 1.0 for c in rules.values())


def test_hard_vote_is_the_mode_of_the_trees(spark):
    df = spark.createDataFrame(
        [(i, float(i % 3), [float(i % 3 == 0) + (i % 7) / 7, float(i % 5)]) for i in range(90)],
        "id long, label double, f array<double>",
    ).withColumn("features", array_to_vector("f"))
    forest = models.forest_classifier(df, num_trees=6, max_depth=3, max_bins=8)
    voted = {r.id: r.prediction for r in models.hard_vote(forest, df, 3).collect()}
    per_tree = []
    for tree in forest.trees:
        per_tree.append({r.id: r.prediction for r in tree.transform(df).select("id", "prediction").collect()})
    for i, got in voted.items():
        counts = [sum(1 for t in per_tree if t[i] == c) for c in range(3)]
        assert got == float(counts.index(max(counts)))


def test_threshold_curves_count_ties_together(spark):
    rows = [(0.9, 1.0), (0.5, 0.0), (0.5, 1.0), (0.1, 0.0)]
    got = {}
    for r in curves.threshold_curves(spark.createDataFrame(rows, "score double, label double")).collect():
        got.setdefault(r.metric, []).append((r.x, round(r.y, 4)))
    assert sorted(got["precision"]) == [(0.1, 0.5), (0.5, 0.6667), (0.9, 1.0)]
    assert sorted(got["recall"]) == [(0.1, 1.0), (0.5, 1.0), (0.9, 0.5)]
    assert sorted(got["roc"]) == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0), (1.0, 1.0)]


def test_days_with_a_second_of_60_are_rejected(spark):
    from tidemark.functions.text import parse_iso_utc_stamp

    days = spark.createDataFrame([("2025-01-01T10:59:60Z",), ("2025-01-01T10:59:59Z",)], "d string")
    assert [r.d is None for r in days.select(parse_iso_utc_stamp(F.col("d")).alias("d")).collect()] == [True, False]


def test_training_sets_in_even_partitions(spark):
    """One partition is too few for many rows, and each task has a cost of its own in every pass."""
    for partitions, rows, want in ((1, 60_000, 4), (20, 60_000, 4), (8, 15_000, 2), (1, 0, 1), (2, 1_000_000, 5)):
        held = models.compact(spark.range(0, rows, 1, partitions).toDF("x"))
        assert (held.rdd.getNumPartitions(), held.count()) == (want, rows)


def test_tree_does_not_depend_on_its_memory(spark):
    rows = spark.range(3000).select((F.col("id") * 7 % 13 % 3).cast("double").alias("label"), F.array(F.col("id") % 13.0, F.col("id") % 7.0).alias("x"))
    rows = rows.select("label", array_to_vector("x").alias("features"))
    assert models.tree_classifier(rows, memory_mb=1).toDebugString.split("\n", 1)[1] == models.tree_classifier(rows).toDebugString.split("\n", 1)[1]
