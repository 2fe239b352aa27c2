"""Tables to which every batch of a stream adds rows of its own."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows that all batches of ``write_batches`` added to a table, or those ``before`` a batch."""
    rows = spark.read.schema(schema).parquet(path)
    return (rows if before is None else rows.where(F.col("batch") < before)).select(*schema.names)


def write_batches(stream: DataFrame, target: str, tables: Mapping[str, tuple[T.StructType, Callable[[DataFrame, DataFrame], DataFrame]]]) -> None:
    """Take up what has arrived, and add to each of the named ``tables`` under ``target`` what its function makes of a batch
    and of the rows that earlier batches added.

    A batch that is done again after a stop replaces its own rows, and the stream's checkpoint records the
    batches that are done, so each counts once."""
    for name, (schema, _) in tables.items():
        stream.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(f"{target}/{name}/batch=-1")

    def add(batch: DataFrame, batch_id: int) -> None:
        for name, (schema, made_of) in tables.items():
            earlier = read_batches(batch.sparkSession, f"{target}/{name}", schema, before=batch_id)
            made_of(batch, earlier).write.mode("overwrite").parquet(f"{target}/{name}/batch={batch_id}")

    stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{target}/checkpoint").trigger(availableNow=True).start().awaitTermination()
