"""How far the rows of each period have moved from all earlier ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drift(rows: DataFrame, period: str, measures: Mapping[str, Column]) -> DataFrame:
    """Compare each ``period`` but the first with all before it: ``period, measure, n, n_before, distance``.

    The distance is the largest difference, over all values, between the shares of rows up to that value. Rows are counted by period
    and value first; what follows goes over these counts, which do not grow with the rows of a period. Nulls of a measure come before all its values.
    """
    named = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()]))
    counts = rows.select(F.col(period).alias("seen"), named).groupBy("measure", "value", "seen").agg(F.count("*").alias("n"))
    periods = rows.agg(F.array_sort(F.collect_set(period)))
    later = counts.withColumn("periods", periods.scalar()).withColumn(period, F.explode(F.expr("filter(periods, p -> p >= seen)")))
    now = F.col("seen") == F.col(period)
    values = later.groupBy(period, "measure", "value").agg(
        F.sum(F.when(now, F.col("n")).otherwise(0)).alias("n"), F.sum(F.when(now, 0).otherwise(F.col("n"))).alias("n_before")
    )
    whole = Window.partitionBy(period, "measure")
    up_to = whole.orderBy("value")
    apart = F.abs(F.sum("n").over(up_to) / F.sum("n").over(whole) - F.try_divide(F.sum("n_before").over(up_to), F.sum("n_before").over(whole)))
    return values.withColumn("apart", apart).groupBy(period, "measure").agg(
        F.sum("n").alias("n"), F.sum("n_before").alias("n_before"), F.max("apart").alias("distance")
    ).where("n_before > 0")
