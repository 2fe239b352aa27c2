"""What was known of a key's other rows when each row was made (a point-in-time join)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_before(rows: DataFrame, key: str, made: str, known: str, outcome: str) -> DataFrame:
    """Add what the other rows of the same ``key`` had shown before the day on which each row was made.

    A row is made on the day ``made`` and its ``outcome`` (0 or 1) is known after the day ``known``. Added are ``n_past``,
    the other rows with a ``known`` day before ``made``; ``n_hits``, the sum of their outcomes; and ``last_known``, the latest of
    their days, null without any. A row known before it was made is not part of its own past.

    Rows are summed up by key and day first, so no range join is made, and the running totals of a key go over at most
    one row for each day, however many rows it has.
    """
    days = (
        rows.select(key, F.col(known).alias("_day"), F.lit(1).alias("_n"), F.col(outcome).cast("long").alias("_hits"))
        .unionByName(rows.select(key, F.col(made).alias("_day"), F.lit(0).alias("_n"), F.lit(0).cast("long").alias("_hits")))
        .groupBy(key, "_day").agg(F.sum("_n").alias("_n"), F.sum("_hits").alias("_hits"))
    )
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)

    def last(value):
        return F.last(F.when(F.col("_n") > 0, value), ignorenulls=True).over(earlier)

    days = days.withColumn("_previous", last(F.col("_day"))).select(
        F.col(key).alias("_key"), "_day",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_past"),
        F.coalesce(F.sum("_hits").over(earlier), F.lit(0)).alias("_past_hits"),
        last(F.struct("_day", "_n", "_previous")).alias("_last"),
    )
    own = F.coalesce((F.col(known) < F.col(made)).cast("int"), F.lit(0))
    alone = (own == 1) & (F.col("_last._day") == F.col(known)) & (F.col("_last._n") == 1)
    return rows.join(days, (F.col(key) == F.col("_key")) & (F.col(made) == F.col("_day"))).select(
        *rows.columns,
        (F.col("_past") - own).alias("n_past"),
        (F.col("_past_hits") - own * F.col(outcome)).alias("n_hits"),
        F.when(alone, F.col("_last._previous")).otherwise(F.col("_last._day")).alias("last_known"),
    )
