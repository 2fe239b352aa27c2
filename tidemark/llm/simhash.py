"""Near copies of texts by 64-bit SimHash fingerprints.

Texts with mostly the same runs of words get fingerprints that differ in few bits. If two
fingerprints differ in few bits and are cut into more blocks than that, some blocks are
equal. So fingerprints meet where they agree on a choice of blocks, and only those are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.graph import connected_components, stored

SEED = 42
MEETING = 512  # fingerprints that are compared pair by pair where they meet; more meet on further blocks first
HASHES = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: str, n: int = 3) -> int:
    """The majority, bit by bit, of the XXH64 hashes of all runs of ``n`` words.

    Words are what white space parts, with A-Z lower-cased. A text of fewer words is one run;
    one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    joined = b" ".join(words)
    runs = max(len(words) - n + 1, min(len(words), 1))
    counts = np.zeros(64, np.int64)
    for low in range(0, runs, HASHES):
        some = range(low, min(low + HASHES, runs))
        hashes = np.fromiter((xxh64_intdigest(joined[ends[k] : ends[min(k + n, len(words))] - 1], SEED) for k in some), "<u8", len(some))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > runs, bitorder="little").tobytes(), "little")


def _fingerprints(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py() or "", n) for text in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])

    return run


def block_masks(bits: int, agreed: int = 0) -> list[int]:
    """Masks of which at least one covers only equal bits of any two fingerprints up to ``bits`` bits apart.

    The bits outside ``agreed`` are cut into ``bits`` + 2 blocks; each mask covers two of them.
    """
    places = [k for k in range(64) if not agreed >> k & 1]
    blocks = [sum(1 << int(k) for k in part) for part in np.array_split(places, bits + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _agreeing(prints: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """Each fingerprint under the masks that follow its ``mask``, with its bits there as ``key``."""
    following = F.create_map(*[F.lit(x) for mask, new in masks.items() for x in (_signed(mask), F.array(*[F.lit(_signed(m)) for m in new]))])
    return prints.select("print", F.explode(following[F.col("mask")]).alias("mask")).distinct().withColumn("key", F.expr("print & mask"))


def close_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct longs in column ``print`` that differ in at most ``bits`` bits.

    Where more than ``MEETING`` fingerprints agree on two blocks, these meet again on two
    blocks of the bits left over, and so on. Distinct fingerprints that agree on nearly all bits are
    few, so this ends by itself and no meeting place grows with the data.
    """
    masks = {0: block_masks(bits)}
    meeting = prints.select("print", F.lit(0).cast("long").alias("mask"))
    found = []
    while True:
        sizes = F.count("*").over(Window.partitionBy("mask", "key"))
        keyed = stored(_agreeing(meeting, masks).withColumn("n", sizes).where("n > 1"), "blocks")
        few = keyed.where(F.col("n") <= MEETING)
        pairs = few.withColumnRenamed("print", "a").join(few.withColumnRenamed("print", "b"), ["mask", "key"])
        found.append(pairs.where("a < b").where(F.bit_count(F.expr("a ^ b")) <= bits).select("a", "b"))
        meeting = keyed.where(F.col("n") > MEETING)
        if meeting.isEmpty():
            return reduce(DataFrame.union, found).distinct()
        masks = {mask: [mask | more for more in block_masks(bits, mask)] for new in masks.values() for mask in new}


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 3, bits: int = 2) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``bits`` differing bits.

    Returns a row for each row of ``docs``: the id, ``fingerprint`` as 16 hexadecimal digits,
    and ``component_id``, the smallest id that the links reach, itself included. Null, empty and blank
    texts have fingerprint 0 and are linked like all others. A row without an id gets the component of its
    fingerprint, which is null if no linked row has an id.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = stored(slim.mapInArrow(_fingerprints(n), f"id {id_type}, print long"), "prints")
    classes = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "classes")
    groups = connected_components(close_fingerprints(classes, bits))
    classes = classes.join(groups, classes["print"] == groups.node, "left").select("print", "first", F.coalesce("component", "print").alias("group"))
    least = classes.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(classes.join(least, "group").select("print", "component_id"), "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents over three-word runs, and groups within two bits."""
    return simhash_groups(spark.read.parquet(f"{tables}/documents.parquet"))
