"""Items that rules predict for baskets, on baskets and rules made up for the tests."""

import random

from tidemark.operators.itemsets import predicted_items
from tidemark.plans import baskets as B
from tests.oracle import assert_same_rows

RULES = "antecedent array<string>, consequent string, confidence double"
BASKETS = "basket_id long, items array<string>"


def test_matches_sql(spark, small_dir):
    assert_same_rows(B.basket_suggestions(spark, small_dir), small_dir, B.BASKET_SUGGESTIONS_SQL)


def test_matches_brute_force(spark):
    rng = random.Random(6)
    names = ["Tea", "tea", "jam", "milk", "oats", "é", "漢"]
    rules = {(tuple(sorted(rng.sample(names, rng.randrange(1, 5)))), rng.choice(names)): round(rng.random(), 2) for _ in range(60)}
    rules = [(list(a), c, p) for (a, c), p in rules.items() if c not in a]
    baskets = [(k, rng.sample([*names, "other"], rng.randrange(9))) for k in range(150)]
    want = {}
    for k, items in baskets:
        for a, c, p in rules:
            if set(a) <= set(items) and c not in items:
                want[k, c] = max(p, want.get((k, c), 0))
    got = predicted_items(spark.createDataFrame(baskets, BASKETS), spark.createDataFrame(rules, RULES)).collect()
    assert {(r.basket_id, r.item): r.confidence for r in got} == want and len(got) == len(want)


def test_no_rules_and_no_baskets(spark):
    baskets, rules = spark.createDataFrame([(1, ["tea"])], BASKETS), spark.createDataFrame([(["tea"], "jam", 1.0)], RULES)
    assert predicted_items(baskets, rules.limit(0)).collect() == []
    assert predicted_items(baskets.limit(0), rules).collect() == []
