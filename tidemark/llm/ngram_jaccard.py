"""Near-duplicate texts by the exact Jaccard similarity of their word n-grams.

Texts that may be alike are first gathered into groups: exact copies collapse into
one representative, and representatives that agree on a short min-hash key are
connected. Within a group, texts are laid out in tiles by the size of their n-gram
set, since sets that differ too much in size cannot be alike. In a tile, the bits of
hashed bitmaps that one set has and the other lacks bound their overlap from above;
only pairs that pass the bound have their sorted n-gram arrays intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components, stored
from tidemark.llm.text import FOLDED, Texts, mix, texts, windows

BITMAP_WORDS = 64  # 4096 bits for each text
TILE_SHINGLES = 500_000  # n-grams that one side of a tile holds, on average, at most
KEY_VALUES = 4  # min-hash values in a key
MISS = 1e-10  # chance that a pair right at the threshold shares no key


def _shingles(part: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, sorted, laid end to end, and where each text's begin."""
    starts, ends = part.words()
    rows = part.rows(starts)
    grams, at = windows(part.hashes(starts, ends, FOLDED), rows, n, whole=True)
    borders = np.searchsorted(rows[at] if len(at) else at, np.arange(len(part) + 1))
    sets = [np.unique(grams[a:b]) for a, b in zip(borders[:-1], borders[1:], strict=True)]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def _prints(n: int, keys: int):
    """For each text: its set's size, a 128-bit print of the set, and its min-hash keys."""
    factors = np.random.default_rng(5).integers(0, 1 << 63, keys * KEY_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                values, borders = _shingles(part, n)
                sizes = np.diff(borders)
                full = sizes > 0
                at = borders[:-1][full]
                least = np.zeros((len(factors), len(at)), np.uint64)
                prints = np.zeros((2, len(part)), np.uint64)
                if len(at):
                    for k, factor in enumerate(factors):
                        least[k] = np.minimum.reduceat(values * factor, at)
                    prints[0][full] = np.add.reduceat(values, at)
                    prints[1][full] = np.add.reduceat(mix(values), at)
                key = np.zeros((keys, len(at)), np.uint64)
                for k in range(KEY_VALUES):
                    key = mix(key + least[k::KEY_VALUES]) + np.arange(keys, dtype=np.uint64)[:, None]
                offsets = np.concatenate([[0], np.cumsum(np.where(full, keys, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, len(part)),
                        pa.array(sizes, pa.int64()),
                        *(pa.array(p.view(np.int64)) for p in prints),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(key.T.ravel().view(np.int64))),
                    ],
                    names=["id", "n_shingles", "print_a", "print_b", "keys"],
                )

    return run


def linked_pairs(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what the sets' similarities connect.

    Two sets are linked when 100 * intersection >= percent * union. Pairs whose sets
    are already connected are passed over; with ``sides``, so are pairs of one side.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    sides = None if sides is None else sides[order]
    sizes = np.array([len(s) for s in sets])
    bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    for row, values in zip(bits, sets, strict=True):
        place = values >> np.uint64(64 - 12)
        np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    group = np.arange(len(sets))
    found = []
    for i in range(1, len(sets)):
        near = np.arange(np.searchsorted(sizes, percent * sizes[i] / 100 - 1e-6), i)
        near = near[group[near] != group[i]]
        if sides is not None:
            near = near[sides[near] != sides[i]]
        if not len(near):
            continue
        only_i = np.bitwise_count(bits[i] & ~bits[near]).sum(1, dtype=np.int64)
        only_near = np.bitwise_count(bits[near] & ~bits[i]).sum(1, dtype=np.int64)
        most = np.minimum(sizes[i] - only_i, sizes[near] - only_near)
        near, most = (x[100 * most >= percent * (sizes[i] + sizes[near] - most)] for x in (near, most))
        for j in near[np.argsort(-most, kind="stable")]:
            if group[j] != group[i]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    found.append((int(order[i]), int(order[j])))
                    group[group == group[i]] = group[j]
    return found


def _tile_links(n: int, percent: int):
    def run(tile: pa.Table) -> pa.Table:
        sets = []
        for part in texts(tile.column("text").combine_chunks()):
            values, borders = _shingles(part, n)
            sets += [values[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True)]
        sides = np.asarray(tile.column("side"))
        found = linked_pairs(sets, percent, sides if sides.any() else None)
        ids = tile.column("id").combine_chunks()
        return pa.table({k: ids.take(pa.array([p[i] for p in found], pa.int64())) for i, k in enumerate("ab")})

    return run


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """The tiles (``tile``, ``side``) of each member (``id``, ``component``, ``n_shingles``).

    A small group is one tile. A large one is cut into bands of set sizes and each band
    into cells; a cell meets the cells of its own band and of the next, so every pair
    that can be alike meets in one tile, whose size does not grow with the group.
    Cells of side 0 and 1 meet only each other; a cell that meets itself has side 0.
    """
    band = F.floor(F.log("n_shingles") / (math.log(100 / percent) * 1.0001))
    members = members.withColumn("band", band)
    bands = members.groupBy("component", "band").agg(F.sum("n_shingles").alias("held"))
    whole = bands.groupBy("component").agg((F.sum("held") > TILE_SHINGLES).alias("large"))
    bands = bands.join(whole, "component").withColumn("cells", F.ceil(F.col("held") / TILE_SHINGLES))
    nearby = (
        bands.where("large")
        .select("component", F.explode(F.array(*(F.col("band") + d for d in (-1, 0, 1)))).alias("band"),
                F.struct(F.col("band").alias("of"), "cells").alias("cell"))
        .groupBy("component", "band").agg(F.map_from_entries(F.collect_list("cell")).alias("cells"))
    )  # three entries at most
    cell = "pmod(xxhash64(id), cells[band])"
    return (
        members.join(nearby, ["component", "band"], "left")
        .withColumn("cell", F.expr(cell))
        .withColumn("tile", F.explode(F.expr("""
            if(cells is null,
               array(named_struct('band', -1D, 'low', 0L, 'high', 0L, 'next', false, 'side', 0)),
               concat(
                 transform(sequence(0L, cells[band] - 1), c -> named_struct('band', double(band),
                   'low', least(c, cell), 'high', greatest(c, cell), 'next', false, 'side', int(cell > c))),
                 if(cells[band + 1] is null, array(), transform(sequence(0L, cells[band + 1] - 1), c -> named_struct(
                   'band', double(band), 'low', cell, 'high', c, 'next', true, 'side', 0))),
                 if(cells[band - 1] is null, array(), transform(sequence(0L, cells[band - 1] - 1), c -> named_struct(
                   'band', double(band - 1), 'low', c, 'high', cell, 'next', true, 'side', 1)))))""")))
        .select("id", F.struct("component", "tile.band", "tile.low", "tile.high", "tile.next").alias("tile"), "tile.side")
    )


def ngram_jaccard_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of distinct word ``n``-grams are at least ``percent`` per cent alike.

    Words are runs of bytes other than white space, with A-Z lower-cased; a text of
    fewer than ``n`` words has one n-gram, all its words. Returns a row for each row of
    ``docs``: the id, ``n_shingles``, and ``component_id``, the smallest id that the
    links of its text reach, itself included. Null, empty and blank texts have size 0 and
    link with nothing; rows without an id keep a null component. Rows that repeat an id
    count as one node. The candidate keys miss a pair right at the threshold with a
    chance under ``MISS``, and closer pairs with far smaller ones.
    """
    share = (percent / 100) ** KEY_VALUES
    keys = 1 if share >= 1 else math.ceil(math.log(MISS) / math.log(1 - share))
    id_type = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = stored(
        docs.mapInArrow(_prints(n, keys), f"id {id_type}, n_shingles long, print_a long, print_b long, keys array<long>"), "prints"
    )
    usable = prints.where("n_shingles > 0 and id is not null")
    first = usable.groupBy("n_shingles", "print_a", "print_b").agg(F.min("id").alias("first"))
    copies = stored(usable.drop("keys").join(first, ["n_shingles", "print_a", "print_b"]).select("id", "first", "n_shingles"), "copies")
    apart = copies.where("id = first").select("id", "n_shingles").dropDuplicates(["id"])

    keyed = usable.join(apart.select("id"), "id", "left_semi").select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("top")).where("top > b")
    maybe = connected_components(keyed.join(shared, "key").select(F.col("id").alias("a"), "b"))
    tiles = _tiles(maybe.withColumnRenamed("node", "id").join(apart, "id"), percent)
    links = (
        tiles.join(docs, "id").groupBy("tile")
        .applyInArrow(_tile_links(n, percent), f"a {id_type}, b {id_type}")
    )
    same = copies.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.union(same))
    return (
        prints.select("id", "n_shingles").join(groups, prints.id == groups.node, "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word n-grams, 85 per cent alike."""
    return ngram_jaccard_groups(spark.read.parquet(f"{tables}/documents.parquet"), n=4, percent=85)
