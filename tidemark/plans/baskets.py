"""Market-basket jobs: clean baskets, frequent itemsets, rules, per-store
rules and frequent items.

Baskets are the distinct rows of the till table; a basket's items are the
distinct tokens of its line split on runs of white space (case kept), and
baskets with no items count in the total.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import itemsets as I
from tidemark.session import cut_lineage, run_dir
from tidemark.sources import read_table
from tidemark.sources.baskets import scan_baskets
from tidemark.sources.sinks import write_table


def basket_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per basket with its clean item list, in order of first appearance."""
    return scan_baskets(read_table(spark, tables_dir, "baskets"))


def _mined(spark, tables_dir, min_support=0.4):
    baskets = basket_scan(spark, tables_dir).select("items").persist()
    return I.mine(baskets, min_support)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets in at least 40% of baskets with their basket counts."""
    model, _ = _mined(spark, tables_dir)
    return I.frequent_itemsets(model)


def large_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets (support 0.4) of three or more items."""
    model, _ = _mined(spark, tables_dir)
    return I.large_itemsets(I.frequent_itemsets(model))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-consequent rules with confidence >= 0.8 among itemsets of support 0.4."""
    model, _ = _mined(spark, tables_dir)
    return I.association_rules(model, 0.8)


def basket_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items to offer to each basket: those that the confident rules predict and that it lacks."""
    baskets = basket_scan(spark, tables_dir).select("basket_id", "items")
    return I.predicted_items(baskets, association_rules(spark, tables_dir))


def basket_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine once; write the large itemsets and the rules (with their text) as
    tables; return the rules."""
    model, _ = _mined(spark, tables_dir)
    out = run_dir(spark, "basket_rules_report")
    write_table(I.large_itemsets(I.frequent_itemsets(model)), f"{out}/large_itemsets")
    rules = I.association_rules(model, 0.8)
    report = rules.select("antecedent", "consequent", "confidence", I.rule_text(F.col("antecedent"), F.col("consequent")).alias("rule"))
    path = write_table(report, f"{out}/rules")
    return spark.read.parquet(path)


def store_itemsets(spark: SparkSession, tables_dir: str, min_baskets: int = 20, min_support: float = 0.4) -> DataFrame:
    """Frequent itemsets of each store with at least ``min_baskets`` baskets: ``items``, ``freq`` and
    ``n_baskets``, the store's basket count, against which support is measured.

    Stores whose basket counts lie within a factor of two are mined in one distributed
    FP-growth: every item is tagged with its store ('<store> <item>'; tokens hold no spaces), so
    itemsets never mix stores, and a basket keeps only items frequent in its own store. The
    threshold of a run is the smallest of its stores, at least half that of any, so
    few surplus itemsets are mined; they are then held to their own store's threshold. A hot
    store is spread over the item partitions rather than mined in one task."""
    baskets = basket_scan(spark, tables_dir).select("basket_id", "store_id", "items")
    sizes = baskets.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_baskets")).where(F.col("n_baskets") >= min_baskets)
    sizes = sizes.withColumn("threshold", F.ceil(F.col("n_baskets") * min_support - F.lit(1e-9)).cast("long"))
    sizes = sizes.withColumn("band", F.floor(F.log2("n_baskets")).cast("int"))
    tokens = baskets.join(sizes, "store_id").select("basket_id", "store_id", "threshold", "band", F.explode("items").alias("item"))
    frequent = tokens.groupBy("store_id", "item", "threshold").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= F.col("threshold"))
    tagged = tokens.join(frequent.select("store_id", "item"), ["store_id", "item"]).groupBy("band", "basket_id").agg(
        F.collect_list(F.concat_ws(" ", F.col("store_id").cast("string"), F.col("item"))).alias("items")
    ).persist()
    found = spark.createDataFrame([], "items array<string>, freq long")
    # One run for each doubling of the store size, which no data can make many.
    for band in sizes.groupBy("band").agg(F.min("threshold").alias("least")).collect():
        some = tagged.where(F.col("band") == band.band)
        if n := some.count():
            model = FPGrowth(itemsCol="items", minSupport=I.support_for_count(band.least, n), minConfidence=0.0).fit(some)
            found = found.unionByName(model.freqItemsets.select("items", F.col("freq").cast("long")))
    found = cut_lineage(found)  # mined only now, while the baskets are kept
    tagged.unpersist()
    sets = found.select(
        F.split(F.col("items")[0], " ", 2)[0].cast("int").alias("store_id"),
        F.array_sort(F.transform("items", lambda t: F.split(t, " ", 2)[1])).alias("items"), "freq",
    )
    return sets.join(sizes, "store_id").where(F.col("freq") >= F.col("threshold")).select("store_id", "items", "freq", "n_baskets")


def store_association_rules(
    spark: SparkSession, tables_dir: str, min_baskets: int = 20, min_support: float = 0.4, min_confidence: float = 0.8
) -> DataFrame:
    """Rules among the frequent itemsets of each store's own baskets."""
    sets = store_itemsets(spark, tables_dir, min_baskets, min_support)
    rules = I.rules_from_itemsets(sets.select("store_id", "items", "freq"), None, min_confidence, by=["store_id"])
    return rules.select("store_id", "antecedent", "consequent", "confidence")


def approx_frequent_items(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Items found in at least ``min_share`` of baskets, with basket counts.

    The counts are exact: each task adds up its own items before the shuffle, so what
    moves is one row for an item and task, however common the item or long the baskets."""
    baskets = basket_scan(spark, tables_dir)
    least = math.ceil(min_share * baskets.count() - 1e-9)
    counted = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n_baskets"))
    return counted.where(F.col("n_baskets") >= least)


# What each job returns, stated in SQL (DuckDB dialect) over the raw tables; the tests compare the jobs with it.

CLEAN_BASKETS_SQL = r"""
WITH t AS (SELECT basket_id, store_id, placed_at,
                  list_filter(regexp_split_to_array(line, '[\s\x0b]+'), lambda t: t <> '') AS tokens
           FROM (SELECT DISTINCT * FROM baskets))
SELECT basket_id, store_id, placed_at,
       list_filter(tokens, lambda x, i: list_position(tokens, x) = i) AS items
FROM t
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH b AS ({CLEAN_BASKETS_SQL}),
t AS (SELECT ceil(0.4 * count(*) - 1e-9) AS m FROM b),
f1 AS (SELECT item FROM (SELECT unnest(items) AS item FROM b) GROUP BY item HAVING count(*) >= (SELECT m FROM t)),
fl AS (SELECT list(item ORDER BY item) AS l, count(*) AS k FROM f1),
subsets AS (SELECT list_filter(fl.l, lambda x, i: (r.mask >> (i - 1)) & 1 = 1) AS items
            FROM fl JOIN range(1, 1 << (SELECT k FROM fl)) AS r(mask) ON TRUE),
counts AS (SELECT s.items, count(*) AS freq FROM subsets s JOIN b ON list_has_all(b.items, s.items) GROUP BY s.items)
SELECT items, freq FROM counts WHERE freq >= (SELECT m FROM t)
"""

LARGE_ITEMSETS_SQL = f"SELECT items, freq FROM ({FREQUENT_ITEMSETS_SQL}) WHERE len(items) >= 3"

ASSOCIATION_RULES_SQL = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL}),
n AS (SELECT count(*) AS n FROM ({CLEAN_BASKETS_SQL})),
c AS (SELECT items AS s, freq AS fs, unnest(items) AS consequent FROM f WHERE len(items) >= 2),
r AS (SELECT list_sort(list_filter(s, lambda x: x <> consequent)) AS antecedent, consequent, fs FROM c)
SELECT r.antecedent, r.consequent, r.fs / a.freq AS confidence, (r.fs / a.freq) / (one.freq / n.n) AS lift
FROM r JOIN f a ON a.items = r.antecedent JOIN f one ON one.items = [r.consequent], n
WHERE r.fs / a.freq >= 0.8
"""

BASKET_SUGGESTIONS_SQL = f"""
SELECT b.basket_id, r.consequent AS item, max(r.confidence) AS confidence
FROM ({CLEAN_BASKETS_SQL}) b JOIN ({ASSOCIATION_RULES_SQL}) r ON list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent)
GROUP BY ALL
"""

BASKET_RULES_REPORT_SQL = f"""
SELECT antecedent, consequent, confidence, '[' || array_to_string(antecedent, ', ') || '] => [' || consequent || ']' AS rule
FROM ({ASSOCIATION_RULES_SQL})
"""
