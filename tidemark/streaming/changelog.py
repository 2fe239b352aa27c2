"""Exactly-once keyed results from an update-mode streaming aggregation.

Each micro-batch of an update-mode aggregation carries the full current value
of every key it changed. ``foreachBatch`` writes those rows to the folder
``batch=<id>`` with overwrite, so a batch replayed after a failure rewrites the
same folder; the stream checkpoint records which batches are done, so a
restart resumes after the last one. The current table is the row of the
newest batch for each key, which keeps every key exactly once however the
input was cut into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import state_on_disk


def write_changes(stream: DataFrame, target: str, trigger_once: bool = True):
    """Start the update-mode query writing each batch's changed rows under
    ``<target>/changes``; returns the started query."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/changes/batch={batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", f"{target}/checkpoint"
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(stream.sparkSession):
        return writer.start()


def current_rows(spark: SparkSession, target: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row of each key across all written batches."""
    from pyspark.errors import AnalysisException

    try:
        changes = spark.read.parquet(f"{target}/changes")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    cols = [c for c in changes.columns if c != "batch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), "batch").alias("_r"))
    return latest.select(*keys, "_r.*")


def write_final(stream: DataFrame, target: str):
    """Start the append-mode query: each window is written once, when the
    watermark passes its end, to the parquet file sink ``<target>/final``
    (exactly once through the sink's commit log and the checkpoint)."""
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{target}/final")
        .option("checkpointLocation", f"{target}/checkpoint-final")
        .trigger(availableNow=True)
    )
    with state_on_disk(stream.sparkSession):
        return writer.start()


def final_then_open(spark: SparkSession, target: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Windows already emitted as final, plus the current rows of windows the
    watermark has not closed yet (from the change log), one row per key."""
    from pyspark.errors import AnalysisException

    current = current_rows(spark, target, keys, schema)
    try:
        final = spark.read.schema(schema).parquet(f"{target}/final")
    except AnalysisException:
        return current
    return final.unionByName(current.join(final.select(*keys), list(keys), "left_anti"))
