"""Shopping baskets as typed at the till."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import distinct_tokens
from tidemark.sources.schemas import distinct_rows


def scan_baskets(raw: DataFrame) -> DataFrame:
    """One row per distinct basket with its clean item list: the distinct tokens
    of the line split on runs of white space, empty tokens dropped, in order of
    first appearance, case kept. Baskets with no items are kept (they count in
    the basket total)."""
    return distinct_rows(raw, ["basket_id", "store_id", "placed_at", "line"]).select(
        "basket_id", "store_id", "placed_at", distinct_tokens(F.col("line")).alias("items")
    )
