"""Manifest of a dataset as a Merkle tree, and proof that received rows are those it lists.

Every row is hashed. The hashes of each group of rows form a tree, and the tops of the groups one more above
them. All levels are stored as nodes that name their parent. To check a received row, a
recursive query climbs from its leaf to the root: at each level it appends the hashes of the node's siblings,
which prove its place, and folds them with the hash of the received row. Only an unchanged row ends at the root.

Hashes are SHA-256 over hexadecimal text and stored as 32 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import stored
from tidemark.operators.ranking import with_positions

WIDTH = 3  # nodes that are hashed together
LEVEL = 1 << 48  # node numbers of one level: a node's number is that of its first leaf, plus this for each level below it
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
with recursive climb(leaf, step, node, folded, siblings) as (
    select leaf, step, node, folded, siblings from {leaves}
    union all
    select leaf, step + 1, parent, unhex(sha2(lower(hex(concat(before, folded, after))), 256)), concat(before, after)
    from climb join {nodes} nodes on climb.node = nodes.node
)
select leaf, step, folded, siblings from climb
"""


@dataclass
class Manifest:
    """``leaves``: ``group``, ``id``, ``copy``, ``node`` and ``hash`` of each row. ``nodes``: ``node``, ``parent`` and the hashes
    of its siblings ``before`` and ``after`` it, for all but the root. ``tops``: the ``hash`` of each ``group``."""

    leaves: DataFrame
    nodes: DataFrame
    tops: DataFrame
    root: str | None


def _hashed(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def row_hash(columns: Sequence[str]) -> Column:
    """The hash of a row: of each value its length in UTF-8 bytes, a colon and itself, or ``-`` if it is null."""
    values = [F.col(c).cast("string") for c in columns]
    return _hashed(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def _leaves(docs: DataFrame, id_column: str, group_column: str, columns: Sequence[str]) -> DataFrame:
    """Hashes of all rows; those of equal id are numbered by their hashes in ``copy``, so that they can be matched."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(group_column).alias("group"), row_hash(columns).alias("hash"))
    return rows.withColumn("copy", F.expr("row_number() over (partition by id order by hash, group)"))


def _grow(level: DataFrame, size: int, height: int) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Build all trees above ``level``, of which the largest has ``size`` nodes there.

    ``level`` has ``group``, ``place`` in the group from 0, the group's ``size``, ``node`` and ``hash``. Returns nodes with
    their parents and siblings, and tops, both level by level, and the height reached.
    """
    nodes, tops = [], [level.where("size = 1")]
    while size > 1:
        height += 1
        size = -(-size // WIDTH)
        runs = level.where("size > 1").groupBy("group", F.expr(f"place div {WIDTH}").alias("place")).agg(
            F.expr(f"ceil(first(size) / {WIDTH})").alias("size"),
            F.sort_array(F.collect_list(F.struct("place", "node", "hash"))).alias("members"),
        )
        text = F.array_join(F.transform("members", lambda m: F.lower(F.hex(m.hash))), "")
        number = F.col("members")[0].node % LEVEL + height * LEVEL
        level = stored(runs.withColumn("node", number).withColumn("hash", _hashed(text)), "nodes")
        siblings = [
            F.expr(f"aggregate(filter(members, m -> m.place {side} member.place), x'', (all, m) -> concat(all, m.hash))").alias(name)
            for side, name in (("<", "before"), (">", "after"))
        ]
        nodes.append(level.select(F.col("node").alias("parent"), "members", F.explode("members").alias("member")).select("member.node", "parent", *siblings))
        tops.append(level.where("size = 1"))
    return nodes, tops, height


def dataset_manifest(docs: DataFrame, columns: Sequence[str], id_column: str = "doc_id", group_column: str = "source") -> Manifest:
    """Hash ``columns`` of all rows into a tree for each group and one over all groups.

    Leaves ascend by id in their group, rows of equal id by hash; null ids and the null group come first.
    Every ``WIDTH`` neighbours, or what is left at the end, are hashed into one until one node remains. An
    empty table has no root.
    """
    leaves = with_positions(_leaves(docs, id_column, group_column, columns), [F.asc_nulls_first(c) for c in ("group", "id", "hash")])
    leaves = stored(leaves.withColumn("node", F.col("position") - 1).drop("position"), "leaves")
    groups = stored(leaves.groupBy("group").agg(F.min("node").alias("first"), F.count("*").alias("size")), "groups")
    placed = leaves.join(groups.withColumnRenamed("group", "of"), F.expr("group <=> of")).withColumn("place", F.expr("node - first"))
    largest, count = groups.agg(F.max("size"), F.count("*")).first()
    nodes, tops, height = _grow(placed, largest or 0, 0)

    columns = ["group", "node", "hash"]
    tops = stored(reduce(DataFrame.union, [t.select(columns) for t in tops]), "tops")
    placed = with_positions(tops, [F.asc_nulls_first("group")]).select(F.lit(0).alias("group"), F.expr("position - 1 as place"), F.lit(count).alias("size"), "node", "hash")
    upper, last, _ = _grow(placed, count, height)
    root = reduce(DataFrame.union, [t.select(F.lower(F.hex("hash"))) for t in last]).first()
    none = leaves.where("false").select("node", F.col("node").alias("parent"), F.col("hash").alias("before"), F.col("hash").alias("after"))
    return Manifest(leaves, reduce(DataFrame.union, [*nodes, *upper], none), tops.select("group", "hash"), root and root[0])


@contextmanager
def _recursion_over_all_rows(spark: SparkSession) -> Iterator[None]:
    """Lift Spark's limit on the rows of a recursive query, which holds for all levels together."""
    before = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.unset(ROW_LIMIT) if before is None else spark.conf.set(ROW_LIMIT, before)


def verify_rows(manifest: Manifest, received: DataFrame, columns: Sequence[str], id_column: str = "doc_id", group_column: str = "source") -> DataFrame:
    """Check received rows against a manifest made of the same ``columns``.

    Returns for each row that the manifest lists, all hashes as hexadecimal text: the id; its ``leaf``; ``subroot``, the top of its
    group; ``root``; ``proof_sha256``, the hash of all siblings on its way to the root; ``folded_root``, where the received
    row leads with them, null if there is none; and ``verified``, whether that is the root. Rows match by id, and
    those that repeat an id in the order of their hashes.
    """
    spark = received.sparkSession
    found = _leaves(received, id_column, group_column, columns).select(F.col("id").alias("found_id"), F.col("copy").alias("found_copy"), F.col("hash").alias("found"))
    leaves = manifest.leaves.join(found, F.expr("id <=> found_id and copy = found_copy"), "left").withColumnRenamed("node", "leaf")
    first = leaves.join(manifest.nodes, F.expr("leaf = node"), "left").select(
        "leaf", F.lit(0).alias("step"), F.col("parent").alias("node"),
        F.when(F.col("parent").isNull(), F.col("found")).otherwise(_hashed(F.lower(F.hex(F.concat("before", "found", "after"))))).alias("folded"),
        F.coalesce(F.concat("before", "after"), F.lit(b"")).alias("siblings"),
    )
    with _recursion_over_all_rows(spark):
        steps = stored(spark.sql(CLIMB, leaves=stored(first, "first-steps"), nodes=manifest.nodes.where(F.col("node") >= LEVEL)), "steps")
    proofs = steps.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("step", "siblings"))).alias("path"), F.max_by("folded", "step").alias("folded"))
    proof = F.sha2(F.array_join(F.transform("path", lambda p: F.lower(F.hex(p.siblings))), ""), 256)
    tops = manifest.tops.select(F.col("group").alias("of"), F.col("hash").alias("top"))
    return (
        manifest.leaves.join(tops, F.expr("group <=> of")).join(proofs, F.expr("node = leaf"))
        .select(
            F.col("id").alias(id_column), F.lower(F.hex("hash")).alias("leaf"), F.lower(F.hex("top")).alias("subroot"), F.lit(manifest.root).alias("root"),
            proof.alias("proof_sha256"), F.lower(F.hex("folded")).alias("folded_root"),
        )
        .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
    )
