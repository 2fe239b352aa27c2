"""Raw table scans, validation with quarantine, and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.schemas import RAW_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``<tables_dir>/<name>.parquet``) with its explicit schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = RAW_TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
