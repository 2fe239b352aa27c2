"""Ranking in a total order without funnelling rows through one task.

A window with no ``partitionBy`` moves every row to a single task. Instead:

* positions (``with_positions``) come from a range-partitioned sort on the full
  key, the index of each row within its sorted partition, and one offset per
  partition;
* running totals (``with_running_totals``) cut the rows into ranges of a
  numeric leading key (boundaries from ``approxQuantile``), total each range
  with a window partitioned by range, and add the offsets of earlier ranges.
  Ties of the leading key stay in one range, so the result is exact; it is used
  on tables with one row per distinct key (the curves), where ties cannot pile up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_splits(df: DataFrame, key: str, buckets: int, rel_error: float = 1e-3) -> list[float]:
    """Strictly increasing Bucketizer splits with about ``buckets`` ranges of ``key``."""
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.approxQuantile(key, probs, rel_error) if probs else []
    inner = sorted({float(q) for q in qs})
    return [float("-inf"), *inner, float("inf")]


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    lead_key: Column,
    totals: dict[str, Column],
    buckets: int | None = None,
) -> DataFrame:
    """Add running totals of ``totals`` (name -> value) along the total order
    ``order``, each row's total including itself.

    ``lead_key`` must be a non-null numeric expression that never decreases along
    ``order`` (normally the first sort key, cast to a number); ``order`` must be a
    total order for the totals to be well defined.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(2, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = df.withColumn("_lead", lead_key.cast("double"))
    for name, value in totals.items():
        keyed = keyed.withColumn(f"_v_{name}", value)
    splits = range_splits(keyed, "_lead", buckets)
    ranged = Bucketizer(splits=splits, inputCol="_lead", outputCol="_range").transform(keyed)
    ranged = ranged.withColumn("_range", F.col("_range").cast("int"))
    sizes = ranged.groupBy("_range").agg(*[F.sum(f"_v_{n}").alias(f"_s_{n}") for n in totals])
    # At most len(splits) - 1 rows: a bounded table, so one task and a broadcast are safe.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", *[F.coalesce(F.sum(f"_s_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in totals]
    )
    upto = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged
    for n in totals:
        out = out.withColumn(f"_l_{n}", F.sum(f"_v_{n}").over(upto))
    out = out.join(F.broadcast(offsets), "_range")
    for n in totals:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.col(f"_l_{n}"))
    helpers = ["_lead", "_range"] + [f"_{p}_{n}" for n in totals for p in ("v", "l", "o")]
    return out.drop(*helpers)


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    lead_key: Column | None = None,
    out: str = "position",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``, the 1-based position of each row in the total order ``order``.

    The rows are sorted by a range-partitioned sort on the full key, so a value
    of the leading key held by many rows is still spread over many tasks. Each
    row's index within its sorted partition comes from
    ``monotonically_increasing_id`` (partition id in the upper bits, index in
    the lower ones); the sorted, numbered rows are written as a checkpoint so
    that both reads below see the same partitions, and each partition's offset
    comes from a table with one row per partition. ``lead_key`` and
    ``buckets`` are accepted for symmetry with ``with_running_totals``.
    """
    from tidemark.session import cut_lineage

    numbered = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_s_n"))
    # One row per sorted partition: a bounded table, so one task and a broadcast are safe.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_s_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def ntile_of(position: Column, n: Column, k: int) -> Column:
    """The ``k``-tile bucket (1..k) of a 1-based ``position`` among ``n`` rows:
    the first ``n mod k`` buckets hold one row more than the others."""
    q = F.floor(n / k)
    r = n % k
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")


def first_n_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column], n: int, out: str = "seq") -> DataFrame:
    """The first ``n`` rows of each key in ``order``, numbered 1..n in ``out``.

    Planned as a window top-k: Spark keeps each key's first ``n`` rows inside every
    map task before the shuffle (a partial group limit), so a key holding a large
    share of the rows sends at most ``n`` rows per map task, never the whole group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)
