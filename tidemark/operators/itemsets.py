"""Frequent itemsets and association rules.

Mining uses Spark ML's parallel FP-growth. An itemset is frequent when at least
``ceil(min_support * N)`` baskets contain it, N counting empty baskets too.
Rules have one consequent: for a frequent itemset S and an item c in S, with
A = S without c, confidence = freq(S) / freq(A) and lift = confidence /
(freq({c}) / N). Items in antecedents and itemsets are sorted by code point.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def support_for_count(min_count: int, n: int) -> float:
    """A support fraction that Spark turns back into exactly ``min_count``
    (it takes ``ceil(support * n)``); half a basket of slack absorbs rounding."""
    return max(min_count - 0.5, 0.0) / n if n else 1.0


def mine(baskets: DataFrame, min_support: float = 0.4, items: str = "items"):
    """Fit FP-growth with the exact count threshold ``ceil(min_support * N)``;
    returns the model and N."""
    n = baskets.count()
    min_count = math.ceil(min_support * n - 1e-9) if n else 1
    model = FPGrowth(itemsCol=items, minSupport=support_for_count(min_count, n), minConfidence=0.0).fit(baskets)
    return model, n


def frequent_itemsets(model) -> DataFrame:
    """``items`` (sorted by code point) and ``freq``."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def large_itemsets(itemsets: DataFrame, min_size: int = 3) -> DataFrame:
    return itemsets.where(F.size("items") >= min_size)


def rules_from_itemsets(itemsets: DataFrame, n: int | None, min_confidence: float = 0.8, by: Sequence[str] = ()) -> DataFrame:
    """One-consequent rules among frequent ``itemsets`` (columns ``by``, ``items``,
    ``freq``), optionally within groups ``by``. Each itemset of two or more
    items yields one candidate per item; its antecedent's count is looked up by
    an equi-join on (group, antecedent) — every antecedent is itself frequent."""
    keyed = itemsets.select(*by, F.array_sort("items").alias("items"), "freq")
    candidates = keyed.where(F.size("items") >= 2).select(
        *by, F.explode("items").alias("consequent"), F.col("items").alias("_s"), F.col("freq").alias("_fs")
    ).withColumn("antecedent", F.array_remove("_s", F.col("consequent")))
    ante = keyed.select(*by, F.col("items").alias("antecedent"), F.col("freq").alias("_fa"))
    single = keyed.where(F.size("items") == 1).select(*by, F.col("items")[0].alias("consequent"), F.col("freq").alias("_fc"))
    rules = candidates.join(ante, [*by, "antecedent"]).withColumn("confidence", F.col("_fs") / F.col("_fa"))
    rules = rules.where(F.col("confidence") >= min_confidence)
    if n is not None:
        rules = rules.join(single, [*by, "consequent"]).withColumn("lift", F.col("confidence") / (F.col("_fc") / F.lit(float(n))))
    return rules.drop("_s", "_fs", "_fa", "_fc")


def association_rules(model, min_confidence: float = 0.8) -> DataFrame:
    """Rules from a fitted FP-growth model: ``antecedent, consequent, confidence, lift``."""
    rules = model.associationRules.where(F.col("confidence") >= min_confidence)
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
    )


def rule_text(antecedent, consequent):
    """'[a, b] => [c]'."""
    return F.concat(F.lit("["), F.array_join(antecedent, ", "), F.lit("] => ["), consequent, F.lit("]"))


def predicted_items(baskets: DataFrame, rules: DataFrame, basket: str = "basket_id") -> DataFrame:
    """The items that ``rules`` predict for each basket and that it lacks: ``basket``, ``item`` and the highest ``confidence``.

    ``rules`` have an ``antecedent``, sorted by code point and held whole by the baskets that they apply to, a ``consequent`` and
    their ``confidence``. Only items of rules matter, so baskets that hold the same ones are looked at once. Antecedents are
    matched item by item: a set of items meets only the rules whose first items it holds, so no table
    of all rules for all baskets is made. The items of the rules travel in the plan. All of them are frequent, so there are at most as many
    as a mean basket holds, divided by the least support.
    """
    rules = cut_lineage(rules.select("antecedent", "consequent", "confidence"))
    named = rules.select(F.explode(F.array_append("antecedent", F.col("consequent"))).alias("item")).distinct().collect()
    of_rules = F.array(*[F.lit(r.item) for r in named]).cast("array<string>")
    held = baskets.select(basket, F.array_sort(F.array_intersect("items", of_rules)).alias("held"))

    place = F.explode(F.sequence(F.lit(1), F.size("antecedent"))).alias("n")
    steps = rules.select("antecedent", place).select(F.expr("slice(antecedent, 1, n - 1)").alias("matched"), F.expr("antecedent[n - 1]").alias("item")).distinct()
    matches = [held.select("held").distinct().withColumn("matched", F.array().cast("array<string>"))]
    for _ in range(rules.agg(F.max(F.size("antecedent"))).first()[0] or 0):
        further = matches[-1].select("held", "matched", F.explode(F.expr("filter(held, i -> i > coalesce(try_element_at(matched, -1), ''))")).alias("item"))
        longer = further.join(steps, ["matched", "item"]).select("held", F.array_append("matched", F.col("item")).alias("matched"))
        matches.append(cut_lineage(longer))
    applying = reduce(DataFrame.unionAll, matches).withColumnRenamed("matched", "antecedent").join(rules, "antecedent")
    lacking = applying.where(~F.array_contains("held", F.col("consequent"))).groupBy("held", F.col("consequent").alias("item")).agg(F.max("confidence").alias("confidence"))
    return held.join(lacking, "held").select(basket, "item", "confidence")
