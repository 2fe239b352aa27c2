"""Basket stream: daily number of baskets containing each item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import distinct_tokens
from tidemark.functions.times import as_event_time, as_wall_clock
from tidemark.sources.schemas import BASKETS
from tidemark.streaming.changelog import current_rows, write_changes
from tidemark.streaming.files import table_stream


def run_daily_item_counts(spark: SparkSession, source: str, target: str, max_files: int | None = None) -> DataFrame:
    """Distinct baskets per (calendar day of placed_at, item), as a stream.

    Repeated baskets are dropped with state keyed by (basket_id, placed_at) and
    evicted by a one-day watermark on placed_at; each basket's distinct items
    are counted per day. Results are an exactly-once change log, read back as
    one row per (day, item)."""
    stream = table_stream(spark, source, BASKETS, max_files)
    baskets = (
        stream.withColumn("_event", as_event_time(F.col("placed_at")))
        .withWatermark("_event", "1 day")
        .dropDuplicates(["basket_id", "_event"])
    )
    items = baskets.select(
        F.window("_event", "1 day").alias("w"), F.explode(distinct_tokens(F.col("line"))).alias("item")
    )
    counts = items.groupBy("w", "item").agg(F.count(F.lit(1)).alias("n_baskets")).select(
        as_wall_clock(F.col("w.start")).cast("date").alias("day"), "item", "n_baskets"
    )
    write_changes(counts, f"{target}/counts").awaitTermination()
    return current_rows(spark, f"{target}/counts", ["day", "item"], "day date, item string, n_baskets bigint")
