"""Connection streams: windowed tag counts and anomaly scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import as_event_time, as_wall_clock
from tidemark.operators.clustering import nearest_centre
from tidemark.sources.schemas import CONNECTION_MEASURES, CONNECTIONS
from tidemark.streaming.changelog import final_then_open, write_changes, write_final
from tidemark.streaming.files import table_stream


def run_tag_counts(spark: SparkSession, source: str, target: str, max_files: int | None = None) -> DataFrame:
    """Distinct connection records per ten-minute window of started_at and tag.

    Repeats are dropped with state keyed by (conn_id, started_at) under a
    ten-minute watermark. Each window is written once, when the watermark
    closes it, by an append-mode query; an update-mode change log keeps the
    windows a bounded input leaves open. One row per (window, tag)."""
    stream = table_stream(spark, source, CONNECTIONS, max_files)
    rows = (
        stream.withColumn("_event", as_event_time(F.col("started_at")))
        .withWatermark("_event", "10 minutes")
        .dropDuplicates(["conn_id", "_event"])
    )
    counts = rows.groupBy(F.window("_event", "10 minutes"), "tag").agg(F.count(F.lit(1)).alias("n")).select(
        as_wall_clock(F.col("window.start")).alias("window_start"), "tag", "n"
    )
    # Each window once in append mode when it closes; the change log keeps those a bounded input leaves open.
    for q in (write_final(counts, f"{target}/counts"), write_changes(counts, f"{target}/counts")):
        q.awaitTermination()
    return final_then_open(spark, f"{target}/counts", ["window_start", "tag"], "window_start timestamp_ntz, tag string, n bigint")


def run_anomaly_scoring(
    spark: SparkSession, source: str, target: str, centres, threshold: float, max_files: int | None = None
) -> DataFrame:
    """Score arriving connections against fitted cluster centres: distance to the
    nearest centre, and ``flagged`` when it exceeds ``threshold``. Resent copies
    are dropped (state keyed by id and start time, evicted by a ten-minute
    watermark); results are appended to a parquet table (exactly once through the sink's commit
    log and the checkpoint); returns the committed rows."""
    stream = (
        table_stream(spark, source, CONNECTIONS, max_files)
        .withColumn("_event", as_event_time(F.col("started_at")))
        .withWatermark("_event", "10 minutes")
        .dropDuplicates(["conn_id", "_event"])
    )
    values = F.array(*[F.col(c).cast("double") for c in CONNECTION_MEASURES])
    scored = stream.withColumn("_near", nearest_centre(values, centres)).select(
        "conn_id", "started_at", "tag",
        F.col("_near.centre").alias("cluster"),
        F.col("_near.distance").alias("distance"),
        (F.col("_near.distance") > F.lit(float(threshold))).alias("flagged"),
    )
    scored.writeStream.format("parquet").option("path", f"{target}/scores").option(
        "checkpointLocation", f"{target}/checkpoint"
    ).trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{target}/scores")
