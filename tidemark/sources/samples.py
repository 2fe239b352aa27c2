"""Sparse labelled text lines (``label index:value ...``, one-based ascending
indices), as read by the LIBSVM format, parsed with Spark SQL expressions.

A line is valid when its trimmed text splits on white space into a number (the
label) followed by ``index:value`` pairs with integer indices >= 1 in strictly
ascending order and finite values. Empty lines and ``#`` comment lines are
skipped; any other line that fails is set aside with a reason. The vector width
of a dataset is the largest index among its valid lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import WHITESPACE, strip_whitespace
from tidemark.functions.vectors import sparse_vector
from tidemark.sources.ratings import Checked
from tidemark.sources.schemas import distinct_rows

# Decimal numbers only: a cast alone would also take "5d", "1f" and hexadecimal forms.
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
PAIR = rf"^[0-9]+:{NUMBER}$"


def _finite(x: F.Column) -> F.Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _pair_check(acc, pair):
    """Fold step over the ``index:value`` tokens: keeps the previous index and
    the first problem found, so each line is checked in one pass."""
    index = F.substring_index(pair, ":", 1).try_cast("int")
    value = F.substring_index(pair, ":", -1).try_cast("double")
    problem = (
        F.when(~pair.rlike(PAIR), F.lit("token is not index:value"))
        .when(index.isNull() | (index < 1), F.lit("index below 1 or not an integer"))
        .when(~_finite(value), F.lit("value is not a finite number"))
        .when(index <= acc["prev"], F.lit("indices not strictly ascending"))
    )
    return F.struct(
        F.coalesce(index, acc["prev"]).alias("prev"),
        F.coalesce(acc["problem"], problem).alias("problem"),
    )


def parse_sample_lines(raw: DataFrame) -> DataFrame:
    """Per distinct sample: label, zero-based indices, values and a ``problem``
    (null when valid). Comment and empty lines are dropped here.

    Each line is split once per use and its pairs are validated in a single
    fold, so the cost stays linear in the line length even when the optimizer
    inlines the parsed columns into the filters."""
    text = strip_whitespace(F.col("line"))
    rows = (
        distinct_rows(raw, ["sample_id", "dataset", "line"])
        .withColumn("_text", text)
        .where((F.col("_text") != "") & ~F.col("_text").startswith("#"))
        .withColumn("_tokens", F.split(F.col("_text"), WHITESPACE))
        .withColumn("_pairs", F.slice(F.col("_tokens"), 2, F.greatest(F.size(F.col("_tokens")) - 1, F.lit(0))))
        .withColumn("label", F.col("_tokens")[0].try_cast("double"))
    )
    start = F.struct(F.lit(0).alias("prev"), F.lit(None).cast("string").alias("problem"))
    checked = F.aggregate(F.col("_pairs"), start, _pair_check)
    problem = F.when(~F.col("_tokens")[0].rlike(f"^{NUMBER}$") | ~_finite(F.col("label")), F.lit("label is not a number")).otherwise(checked["problem"])
    return rows.select(
        "sample_id",
        "dataset",
        "line",
        "label",
        F.transform(F.col("_pairs"), lambda p: F.substring_index(p, ":", 1).try_cast("int") - 1).alias("indices"),
        F.transform(F.col("_pairs"), lambda p: F.substring_index(p, ":", -1).try_cast("double")).alias("values"),
        problem.alias("problem"),
    )


def check_sample_lines(raw: DataFrame) -> Checked:
    """Valid samples ``sample_id, dataset, label, size, indices, values`` and
    malformed lines with a reason. ``size`` is the width of the row's dataset."""
    parsed = parse_sample_lines(raw)
    good = parsed.where(F.col("problem").isNull())
    widths = good.groupBy("dataset").agg(
        F.coalesce(F.max(F.try_element_at(F.col("indices"), F.lit(-1)) + 1), F.lit(0)).cast("int").alias("size")
    )
    # One short row per dataset. A shuffle by dataset would move all its samples to one task.
    valid = good.join(F.broadcast(widths), "dataset").select("sample_id", "dataset", "label", "size", "indices", "values")
    quarantine = parsed.where(F.col("problem").isNotNull()).select(
        "sample_id", "dataset", "line", F.col("problem").alias("reason")
    )
    return Checked(valid, quarantine)


def with_vector_features(samples: DataFrame, out: str = "features") -> DataFrame:
    """Add a sparse ML vector of the row's width, for the estimators."""
    return samples.withColumn(out, sparse_vector(F.col("size"), F.col("indices"), F.col("values")))


def format_sample_line(label: F.Column, indices: F.Column, values: F.Column) -> F.Column:
    """Text ``label i:v ...`` with one-based indices, single spaces, shortest
    round-trip decimals (Spark's double-to-string)."""
    pairs = F.transform(
        values,
        lambda v, k: F.concat((indices[k] + 1).cast("string"), F.lit(":"), v.cast("string")),
    )
    return F.array_join(F.concat(F.array(label.cast("string")), pairs), " ")
