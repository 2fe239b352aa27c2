"""Vector and indicator expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_set_position(cols: Sequence[str]) -> Column:
    """Zero-based position of the first column equal to 1, or -1 if none is set."""
    return (F.array_position(F.array(*[F.col(c).cast("double") for c in cols]), 1.0) - 1).cast("int")


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """An ML vector of width ``size`` from zero-based sorted ``indices`` and their ``values``.

    Spark has no function for it. The vector type reads back from JSON, where it is a
    record of type 0 (sparse) and these three, so the cost follows the entries, not the width."""
    vector = F.struct(F.lit(0).alias("type"), size.alias("size"), indices.alias("indices"), values.alias("values"))
    schema = T.StructType([T.StructField("v", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector.alias("v"))), schema)["v"]
