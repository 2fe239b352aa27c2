"""Readers for the flat-file layouts the jobs also accept: LIBSVM text,
headerless delimited records, CSV with a header, tab-separated ratings and
space-separated baskets."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import distinct_tokens
from tidemark.sources.ratings import Checked


def scan_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``label, features`` from LIBSVM text (one-based ascending indices; blank
    and '#' lines skipped). Pass ``num_features`` to fix the vector width
    instead of inferring it with an extra pass."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headerless delimited records converted by position with a fixed schema.
    There is no quoting, and a field that does not convert fails the job."""
    return spark.read.schema(schema).option("sep", sep).option("quote", "").option("mode", "FAILFAST").csv(path)


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line; empty fields become null; every column is text."""
    return spark.read.option("header", True).option("nullValue", "").csv(path)


def drop_header_rows(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Remove every line equal to ``header`` (a file may repeat its header)."""
    return lines.where(F.col(column) != F.lit(header))


def scan_typed_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> Checked:
    """Comma-separated exports typed by ``schema``, and the records that do not fit it, as text and with a reason.

    Header lines are dropped wherever they stand, as joined exports repeat them. An empty field is null; all other text stays as it
    is, spaces, commas and doubled quotes inside quotes included. With ``multi_line``, quoted text may hold line breaks; a
    file is then read by one task instead of several."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField("_record", T.StringType())])
    records = (
        spark.read.schema(text)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("columnNameOfCorruptRecord", "_record").option("columnPruning", False)
        .option("multiLine", multi_line)
        .csv(path)
    )
    is_header = reduce(Column.__and__, [F.col(f.name).eqNullSafe(f.name) for f in schema])
    fields = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) for f in schema]
    records = records.where(~is_header).select(*fields, "_record")
    typed = [F.col(f.name).try_cast(f.dataType) for f in schema]
    unfit = [F.when(F.col(f.name).isNotNull() & c.isNull(), F.lit(f"{f.name} is not of type {f.dataType.simpleString()}")) for f, c in zip(schema, typed, strict=True)]
    reason = F.coalesce(F.when(F.col("_record").isNotNull(), F.lit("wrong number of fields")), *unfit)
    valid = records.where(reason.isNull()).select(*[c.alias(f.name) for f, c in zip(schema, typed, strict=True)])
    return Checked(valid, records.where(reason.isNotNull()).select(*schema.names, reason.alias("reason")))


WHOLE = r"^[+-]?\d+$"
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def scan_rating_text(spark: SparkSession, path: str, sep: str = "\t") -> Checked:
    """``user_id, film_id, rating`` from the first three fields of each line, and the lines that lack one, with a reason.

    Ids are whole numbers of 64 bits and ratings finite numbers of any size. Later fields are ignored, whatever they hold."""
    fields = F.split("value", re.escape(sep), 4)
    schema = {"user_id": (WHOLE, "long"), "film_id": (WHOLE, "long"), "rating": (DECIMAL, "double")}
    named = spark.read.text(path).select("value", *[F.coalesce(F.get(fields, F.lit(k)), F.lit("")).alias(c) for k, c in enumerate(schema)])
    typed = {c: F.when(F.col(c).rlike(form), F.col(c).try_cast(kind)) for c, (form, kind) in schema.items()}
    typed["rating"] = F.when(F.abs(typed["rating"]) < float("inf"), typed["rating"])
    reason = F.coalesce(*[
        F.when(F.col(c) == "", F.lit(f"{c} is missing")).when(value.isNull(), F.lit(f"{c} is not a number")) for c, value in typed.items()
    ])
    valid = named.where(reason.isNull()).select(*[value.alias(c) for c, value in typed.items()])
    return Checked(valid, named.where(reason.isNotNull()).select(F.col("value").alias("line"), reason.alias("reason")))


def scan_basket_lines(spark: SparkSession, path: str) -> DataFrame:
    """One basket per text line: its distinct whitespace-separated items."""
    return spark.read.text(path).select(distinct_tokens(F.col("value")).alias("items"))
