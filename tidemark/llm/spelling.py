"""Group the spellings of a word that differ in one letter.

Words one edit apart are equal from the front up to the edit and from the back down to it, so they
share a first or a last half. Words that share one are laid out as a matrix of
code points, padded to one width, and whole blocks of them are compared at once: if the common
prefix and suffix of two words cover all but one letter of the longer one, they are one edit apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import stored

LETTERS = "A-Za-zÀ-ÿ"
CELL = 4096  # words of a group that two by two cells meet in a tile
BLOCK = 256  # words compared with a whole tile at once
HELD_BYTES = 1 << 24  # rows of tiles that are taken from Arrow together


def _count_words(min_length: int):
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(word.findall(text.as_buffer().to_pybytes().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    return run


def word_counts(docs: DataFrame, text_column: str = "text", min_length: int = 7) -> DataFrame:
    """How often each ``word`` of at least ``min_length`` letters occurs, ``n``. A word is a whole run
    of Latin letters with A-Z lower-cased; accented letters keep their case. Null texts have none."""
    return docs.select(F.col(text_column)).mapInArrow(_count_words(min_length), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _tiles(words: DataFrame) -> DataFrame:
    """Lay out ``words`` in tiles: all that share a half and are as long as its ``width`` or one letter shorter.

    A group of more than ``CELL`` words is dealt into cells, and each two cells meet in a tile, on
    different ``side`` s. Rows of a tile follow one another, the most frequent words first.
    """
    halves = """explode(flatten(transform(array(length(word), length(word) + 1), width -> array(
        struct(width, false as back, xxhash64(width, false, left(word, width div 2)) as group),
        struct(width, true as back, xxhash64(width, true, right(word, width - width div 2)) as group)))))"""
    keyed = words.select("word", "n", F.expr(halves).alias("half")).select("word", "n", "half.*")
    cells = keyed.groupBy("group").agg(F.ceil(F.count("*") / CELL).alias("cells"), F.count("*").alias("size")).where("size > 1").drop("size")
    meetings = """explode(transform(sequence(0L, cells - 1), other -> struct(
        least(cell, other) as low, greatest(cell, other) as high, int(signum(cell - other)) as side)))"""
    dealt = keyed.join(cells, "group").withColumn("cell", F.expr("pmod(xxhash64(word), cells)")).withColumn("meeting", F.expr(meetings))
    tiles = dealt.select(F.xxhash64("group", "meeting.low", "meeting.high").alias("tile"), "width", "back", "meeting.side", "word", "n")
    return tiles.repartition("tile", "width").sortWithinPartitions("tile", "width", F.desc("n"), "word")


def near_words(words: list[str], width: int, back: bool = False, sides: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """A table that marks which of ``words`` are one edit apart, ``BLOCK`` rows at a time.

    Words have ``width`` letters or one less; two of the shorter ones are not compared, nor are words on the
    same of two ``sides``. With ``back``, pairs that share their first half are left out.
    """
    short = np.array([len(w) < width for w in words])
    fronts = np.array([w.ljust(width, "\0") for w in words], f"<U{width}").view("<u4").reshape(-1, width).T.copy()
    backs = np.array([w.rjust(width, "\0") for w in words], f"<U{width}").view("<u4").reshape(-1, width).T[::-1].copy()
    for low in range(0, len(words), BLOCK):
        some = slice(low, low + BLOCK)
        wanted = ~(short[some, None] & short)
        if sides is not None:
            wanted &= (sides[some, None] != sides) | (sides == 0)
        shared = np.zeros(wanted.shape, np.int32)
        for columns in (fronts, backs):
            alike = np.ones(wanted.shape, bool)
            for column in columns:
                alike &= column[some, None] == column
                if not alike.any():
                    break
                shared += alike
            if back and columns is fronts:
                wanted &= shared < width // 2
        yield wanted & (shared >= width - 1) & (shared < 2 * width)


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each tile of sorted rows, which may lie in several batches."""
    held, size = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            size += batch.nbytes
            if size < HELD_BYTES:
                continue
        if held:
            rows = pa.Table.from_batches(held).combine_chunks()
            keys = np.stack([rows["tile"].to_numpy(), rows["width"].to_numpy()])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), *([len(rows)] if batch is None else [])]
            whole = rows.to_batches()[0] if len(rows) else None
            for low, high in zip(cuts, cuts[1:]):
                yield whole.slice(low, high - low)
            held, size = rows.slice(cuts[-1]).to_batches(), 0


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a tile that has near words there: their number and the first of them."""
    for tile in _whole_tiles(batches):
        words, n = tile["word"], tile["n"]
        tables = near_words(words.to_pylist(), tile["width"][0].as_py(), tile["back"][0].as_py(), tile["side"].to_numpy())
        counts, first = np.concatenate([np.stack([t.sum(1), t.argmax(1)], 1) for t in tables]).T
        found = np.flatnonzero(counts)
        if len(found):
            best = pa.array(first[found])
            yield pa.RecordBatch.from_arrays([words.take(pa.array(found)), pa.array(counts[found]), words.take(best), n.take(best)], names=["word", "n_near", "form", "form_n"])


def _last_forms(forms: DataFrame) -> DataFrame:
    """The end of the chain of forms that begins at each ``word`` with a ``form``, as ``root``.

    Each round doubles the steps taken; forms grow more frequent at each step, so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text_column: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Lead rare spellings back to the frequent words that they differ from in one letter.

    Words (see ``word_counts``) that occur at least ``min_count`` times are near if one letter inserted, deleted
    or replaced makes them equal. A word's ``form`` is its most frequent near word, of equally frequent ones
    the first in code-point order, if that is at least ``ratio`` times as frequent.

    Returns for each word: ``word``, ``form``, ``root`` (where the forms of forms end; the word itself without a form),
    its count ``n``, the number of near words ``n_near`` and the count of the form ``form_n``. Documents without
    words, or an empty table, give no rows.
    """
    words = stored(word_counts(docs, text_column, min_length).where(F.col("n") >= min_count), "words")
    near = _tiles(words).mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    forms = stored(forms, "forms")
    roots = _last_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
