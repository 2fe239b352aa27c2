"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece of text there is exactly one token that can end its
encoding. It is found from left to right: a token that ends here is right when the
prefix before it ends in a token that byte-pair merging would leave next to it.
The last tokens of all prefixes are kept, so appending bytes needs no work on the
bytes before, and after an edit only the prefixes behind it are done again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import free_name

# The split pattern published with the vocabulary: contractions, then runs of letters,
# numbers or other signs with at most one space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT = 400_000  # encoded chunks, and encoded pieces, that a worker process remembers
_JOINED = regex.compile(r"\s \s|\s $")


def chunks(text: str) -> list[str]:
    """Cut a text before its single spaces, each but the first chunk without its space.

    No piece of ``SPLIT`` reaches over such a cut. Where white space piles up around a
    space, the text stays whole.
    """
    return [text] if _JOINED.search(text) else text.split(" ")


class BytePairs:
    """A vocabulary of byte strings whose ids are also their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        # Every ending of a token, with the token's id where the ending is itself a token.
        self._endings = {token[i:]: -1 for token in ranks for i in range(len(token))} | ranks
        self._split = regex.compile(SPLIT)
        self._halves: dict[int, tuple[int, int]] = {}
        self._joins: dict[int, bool] = {}
        self._pieces: dict[str, list[int]] = {}  # encoded before

    @classmethod
    @lru_cache(maxsize=1)
    def read(cls, path: str) -> BytePairs:
        """Read lines of a base64 token and its rank; a worker process reads a file once."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``; a single byte is its own half."""
        if token not in self._halves:
            text = self.tokens[token]
            self._halves[token] = (token, token) if len(text) == 1 else self._last_merge(text)
        return self._halves[token]

    def _last_merge(self, text: bytes) -> tuple[int, int]:
        parts = [self.ranks[text[i : i + 1]] for i in range(len(text))]
        while len(parts) > 2:
            joined = [self.ranks.get(self.tokens[a] + self.tokens[b], len(self.tokens)) for a, b in zip(parts, parts[1:], strict=False)]
            at = joined.index(min(joined))
            parts[at : at + 2] = [joined[at]]
        return parts[0], parts[1]

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` next to each other.

        Follows both tokens back through their merges. At each step the latest merge of
        the two is undone; had the tokens on either side of the border been joined by an
        earlier merge than that, the border would have vanished.
        """
        pair = left << 32 | right
        known = self._joins.get(pair)
        if known is None:
            known = self._joins[pair] = self._border_holds(left, right)
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        undone = len(self.tokens)
        tokens, ranks = self.tokens, self.ranks
        while True:
            # A merge of equal rank happens from left to right, so one that made `right` comes later.
            if ranks.get(tokens[left] + tokens[right], len(tokens)) < undone:
                return False
            single_left, single_right = len(tokens[left]) == 1, len(tokens[right]) == 1
            if single_left and single_right:
                return True
            if single_right or not single_left and left > right:
                undone, left = left, self.halves(left)[1]
            else:
                undone, right = right + 1, self.halves(right)[0]

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``piece``; ``known`` holds those of its first prefixes."""
        last = list(known or ())
        endings, joins = self._endings, self._joins
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = endings.get(piece[start:end])
                if token is None:
                    raise ValueError("the vocabulary lacks a byte")
                if token < 0:
                    continue
                if not start:
                    break
                left = last[start - 1]
                holds = joins.get(left << 32 | token)
                if holds or holds is None and self.side_by_side(left, token):
                    break
            last.append(token)
        return last

    def edited(self, piece: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``piece[start:end]`` by ``new``; prefixes before the edit keep their tokens."""
        piece = piece[:start] + new + piece[end:]
        return piece, self.last_tokens(piece, last[:start])

    def path(self, last: list[int]) -> list[int]:
        """The encoding of a piece from the last tokens of its prefixes."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Encode distinct pieces in sorted order: each goes on from the prefix that it shares with the one before."""
        out, before, last = {}, b"", []
        for piece in sorted(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[piece] = [whole]
                continue
            same = len(commonprefix((before, piece)))
            before, last = piece, self.last_tokens(piece, last[:same])
            out[piece] = self.path(last)
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        split = [self._split.findall(text) for text in texts]
        if len(self._pieces) > KEPT:
            self._pieces.clear()
        new = {piece.encode(): piece for piece in set().union(*split).difference(self._pieces)}
        self._pieces.update((new[piece], ids) for piece, ids in self.encode_pieces(new).items())
        return [list(chain.from_iterable(map(self._pieces.__getitem__, pieces))) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name to open it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


class Chunks:
    """Encoded chunks of text, end to end, and the place of each. Chunks but the first of a text follow a space."""

    def __init__(self, pairs: BytePairs):
        self._pairs = pairs
        self.clear()

    def clear(self) -> None:
        self._places: dict[str, int] = {}
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _add(self, lists: list[list[int]]) -> int:
        """Put encodings at the end; returns the place of the first."""
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(lists), np.int32)])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([*map(len, lists)], dtype=np.int64)])
        return len(self._ends) - 1 - len(lists)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        if len(self._ends) > KEPT:
            self.clear()
        cut = [chunks(text) for text in texts]
        new = list(set().union(*(rest for _, *rest in cut)).difference(self._places))
        self._places.update(zip(new, count(self._add(self._pairs.encode([" " + chunk for chunk in new])))))
        start = self._add(self._pairs.encode([first for first, *_ in cut]))
        places = np.fromiter(chain.from_iterable(chain([first], map(self._places.__getitem__, rest)) for first, (_, *rest) in zip(count(start), cut)), np.int64)
        sizes = self._ends[places + 1] - self._ends[places]
        ends = np.cumsum(sizes)
        ids = self._ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._ends[places] - ends + sizes, sizes)]
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends)[np.cumsum([0, *map(len, cut)])], pa.int32()), pa.array(ids))


@lru_cache(maxsize=1)
def _chunks(path: str) -> Chunks:
    return Chunks(BytePairs.read(path))


def _encode(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _chunks(SparkFiles.get(name))
        for batch in batches:
            rows = batch.column(batch.num_columns - 1)
            for at in range(0, len(rows), 200):
                encoded = known.encode(pc.fill_null(rows.slice(at, 200), "").to_pylist())
                yield pa.RecordBatch.from_arrays([*(c.slice(at, 200) for c in batch.columns[:-1]), encoded], names=[*batch.schema.names[:-1], "token_ids"])

    return run


def _decode(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(BytePairs.read(SparkFiles.get(name)).tokens, pa.binary())
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("token_ids"))
            for at in range(0, len(ids), 200):
                some = ids.slice(at, 200)
                borders = np.cumsum([0, *pc.fill_null(pc.list_value_length(some), 0).to_numpy(zero_copy_only=False)])
                taken = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), tokens.take(some.flatten()))
                yield pa.RecordBatch.from_arrays([*(c.slice(at, 200) for c in batch.columns), pc.binary_join(taken, b"")], names=[*batch.schema.names, "decoded"])

    return run


def _types(df: DataFrame) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema)


def encode_texts(docs: DataFrame, ranks: str, text_column: str = "text") -> DataFrame:
    """Replace the text of every row by ``token_ids``; null and empty texts have none.

    ``ranks`` is the path of a rank file on the submitting machine. A column that is already
    called ``token_ids`` gives way to the new one.
    """
    name = vocabulary(docs.sparkSession, ranks)
    others = [docs[c] for c in docs.columns if c not in (text_column, "token_ids")]
    rows = docs.select(*others, docs[text_column].cast("string").alias(free_name(docs, "_text")))
    return rows.mapInArrow(_encode(name), ", ".join(filter(None, [_types(docs.select(*others)), "token_ids array<int>"])))


def decode_tokens(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; null counts as no tokens."""
    name = vocabulary(encoded.sparkSession, ranks)
    return encoded.mapInArrow(_decode(name), f"{_types(encoded)}, decoded binary")


def token_digests(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: token counts, and digests of ids and bytes."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return decode_tokens(encode_texts(docs, ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
