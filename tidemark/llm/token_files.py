"""Token ids in binary files, packed in patched frame-of-reference blocks.

Ids are cut into blocks. A block stores its smallest id, the difference of each id to it in
a fixed number of bits, and an exception list for the few ids that need more. The
width is the one that a chosen share of the ids fits into. An index of the blocks' places
lets a reader start anywhere. Layout of a file, all numbers little-endian:

    b"TIDETOK1"
    blocks: u32 count, u32 smallest id, u8 width, u32 exceptions,
            packed low bits (padded to whole bytes),
            u32 position of each exception, u32 high part of each exception
    index:  u64 place of each block
    footer: u64 number of ids, u32 ids in a block, u32 number of blocks, b"TIDETOK1"
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import chunks
from tidemark.llm.graph import stored
from tidemark.llm.remote_files import locate, written
from tidemark.session import run_dir

MAGIC = b"TIDETOK1"
BLOCK_IDS = 4096
FITTING = 0.95  # share of a block's ids that its width must hold
KEPT_CHUNKS = 1_500_000  # encoded words that a worker process remembers
_HEAD = struct.Struct("<IIBI")
_FOOT = struct.Struct("<QII8s")


def pack_block(ids: np.ndarray) -> bytes:
    """Encode some ids (unsigned 32-bit)."""
    least = int(ids.min())
    above = (ids - np.uint32(least)).astype(np.uint32)
    width = int(np.partition(above, k := int(np.ceil(FITTING * len(above))) - 1)[k]).bit_length()
    high = above.astype(np.uint64) >> np.uint64(width)
    odd = np.flatnonzero(high).astype("<u4")
    bits = np.unpackbits(above.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    packed = np.packbits(np.ascontiguousarray(bits), bitorder="little").tobytes()
    return _HEAD.pack(len(ids), least, width, len(odd)) + packed + odd.tobytes() + high[odd].astype("<u4").tobytes()


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of a block."""
    count, least, width, exceptions = _HEAD.unpack_from(data)
    size = (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, _HEAD.size), bitorder="little", count=count * width)
    full = np.zeros((count, 32), np.uint8)
    full[:, :width] = bits.reshape(count, width)
    above = np.packbits(full, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint64)
    odd = np.frombuffer(data, "<u4", 2 * exceptions, _HEAD.size + size)
    above[odd[:exceptions]] |= odd[exceptions:].astype(np.uint64) << np.uint64(width)
    return (above + np.uint64(least)).astype(np.uint32)


class TokenWriter:
    """Writes ids to an open file, a block at a time."""

    def __init__(self, out):
        self.out, self.places, self.at, self.count = out, [], len(MAGIC), 0
        self.waiting: list[np.ndarray] = []
        self.held = 0
        out.write(MAGIC)

    def write(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(np.uint32))
        self.held += len(ids)
        if self.held >= 64 * BLOCK_IDS:
            self._flush(self.held // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)])
        for at in range(0, count, BLOCK_IDS):
            block = pack_block(ids[at : min(at + BLOCK_IDS, count)])
            self.places.append(self.at)
            self.at += self.out.write(block) or len(block)
        self.waiting, self.held = [ids[count:]], len(ids) - count
        self.count += count

    def close(self) -> None:
        self._flush(self.held)
        self.out.write(np.array(self.places, "<u8").tobytes())
        self.out.write(_FOOT.pack(self.count, BLOCK_IDS, len(self.places), MAGIC))


class TokenReader:
    """Reads any range of ids from a file; holds one block at a time."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        self.count, self.block, blocks, magic = _FOOT.unpack(file.read_at(_FOOT.size, size - _FOOT.size))
        if magic != MAGIC or file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        index = size - _FOOT.size - 8 * blocks
        self.places = np.append(np.frombuffer(file.read_at(8 * blocks, index), "<u8"), index).astype(np.int64)
        self.number, self.ids = -1, np.zeros(0, np.uint32)

    def read(self, start: int, count: int) -> np.ndarray:
        if start < 0 or start + count > self.count:
            raise ValueError("beyond the end of the token file")
        parts = [np.zeros(0, np.uint32)]
        while count:
            number, skip = divmod(start, self.block)
            if number != self.number:
                a, b = self.places[number : number + 2]
                self.number, self.ids = number, unpack_block(self.file.read_at(int(b - a), int(a)))
            parts.append(self.ids[skip : skip + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts)


class Encoder:
    """A byte-level tokenizer that remembers how words were encoded."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that begin with a space
        self.opens[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True
        self.kept: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        """Encode words with a space before them: all at once, since each begins with the only token that opens with a space."""
        plain = [word for word in words if word.split() == [word]]
        ids = self._ids("".join(" " + word for word in plain))
        at = np.append(np.flatnonzero(self.opens[ids]), len(ids)) * 4
        if len(at) == len(plain) + 1:
            data, at = ids.tobytes(), at.tolist()
            self.kept.update(zip(plain, (data[a:b] for a, b in zip(at, at[1:], strict=False)), strict=True))
        for word in words.difference(self.kept):
            self.kept[word] = self._ids(" " + word).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [chunks(text) for text in texts]
        if len(self.kept) > KEPT_CHUNKS:
            self.kept.clear()
        self._learn({word for _, *rest in cut for word in rest}.difference(self.kept))
        return [np.frombuffer(b"".join([self._ids(first).tobytes(), *map(self.kept.__getitem__, rest)]), "<u4") for first, *rest in cut]


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One for each worker process, which serves many tasks."""
    return Encoder(path)


def _write(folder: str, name: str, end_id: int):
    """Encode the rows of a task in their order and write them to one file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        part = TaskContext.get().partitionId()
        path, at = f"{folder}/tokens-{part:05d}.bin", 0
        with written(path) as out:
            writer = TokenWriter(out)
            for batch in batches:
                for low in range(0, len(batch), 200):
                    rows = batch.slice(low, 200)
                    counts = []
                    for ids in encoder.encode(pc.fill_null(rows.column(1), "").to_pylist()):
                        ids = np.append(ids, np.uint32(end_id))
                        writer.write(ids)
                        counts.append(len(ids))
                    ends = at + np.cumsum(counts)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), pa.array([part] * len(rows), pa.int32()), pa.array([path] * len(rows)), pa.array(ends - counts), pa.array(counts, pa.int64())],
                        names=["id", "part", "path", "place", "n_tokens"],
                    )
                    at = int(ends[-1])
            writer.close()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts and write their ids, each text's followed by ``end_id``, in order of the row ids.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on the submitting machine. File names
    sort as the ids do; rows without an id come first. Returns a row for each text: ``id``, ``part``,
    ``path`` (its file), ``place`` (its first id there), ``n_tokens`` and ``start`` (its first id
    over all files). Null and empty texts have only the end id.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id")
    id_type = docs.schema[id_column].dataType.simpleString()
    index = stored(
        ordered.mapInArrow(_write(folder, os.path.basename(tokenizer), end_id), f"id {id_type}, part int, path string, place long, n_tokens long"), "token-index"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for a file
    starts = index.groupBy("part").agg(F.sum("n_tokens").alias("held")).select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "part").withColumn("start", F.col("before") + F.col("place")).drop("before")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, reader = None, None
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in ("path", "place", "n_tokens")}
        for low in range(0, len(batch), 200):
            ids = []
            for name, place, count in zip(*(c[low : low + 200] for c in columns.values()), strict=True):
                if name != path:
                    system, local = locate(name)
                    path, reader = name, TokenReader(system.open_input_file(local))
                ids.append(reader.read(place, count))
            data = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*(c.slice(low, 200) for c in batch.columns), data], names=[*batch.schema.names, "ids"])


def read_token_files(index: DataFrame) -> DataFrame:
    """Add ``ids``, the little-endian unsigned 32-bit ids of each row of an index of token files."""
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in index.schema)
    ordered = index.repartitionByRange("path", "place").sortWithinPartitions("path", "place")
    return ordered.mapInArrow(_read, f"{types}, ids binary")


def document_token_files(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and report on what reads back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    index = write_token_files(docs, run_dir(spark, "token-files"), tokenizer, end_id=2)
    return read_token_files(index).select(F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
