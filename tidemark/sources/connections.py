"""Network connection summaries with an attack tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.schemas import CONNECTION_MEASURES, distinct_rows


def connection_features(raw: DataFrame) -> DataFrame:
    """One row per distinct connection: ``conn_id, tag, features array<double>``
    with the 38 numeric measures in file order; protocol, service and flag are
    dropped."""
    return distinct_rows(raw, ["conn_id", "tag", *CONNECTION_MEASURES]).select(
        "conn_id", "tag", F.array(*[F.col(c).cast("double") for c in CONNECTION_MEASURES]).alias("features")
    )
