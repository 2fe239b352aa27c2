"""Tables kept between jobs, and connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with more underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later jobs start from the
    files, whichever executors are lost."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest(edges: DataFrame, with_self: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the smallest of them and ``a``.

    The minimum is aggregated before it is shuffled and joined back, so a row with
    very many neighbours is split like any other skewed join key.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = edges.join(least, "a")
    if with_self:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """Group linked nodes.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Returns ``node`` and
    ``component``, the smallest node that it reaches, for every node of an edge
    between different nodes. Links from nodes to smaller ones are shortened by turns
    at their larger and their smaller ends until nothing changes, which takes
    about as many rounds as the logarithm of the longest chain. Nulls link nothing.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    before = None
    for _ in range(rounds):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_to_smallest(_to_smallest(both, False), True), "links")
    raise RuntimeError(f"links did not settle in {rounds} rounds")
