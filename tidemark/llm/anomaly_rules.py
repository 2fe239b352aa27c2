"""Quality rules, and an isolation forest that judges their statistics together.

Each document is reduced to a few counts. Two rules reject on their own: too few
words, and too many words in repeated three-word runs. The rest is left to an
isolation forest: random splits of the statistics isolate odd documents after few
steps, so a short mean path marks an anomaly. How short is too short is set on
labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import stored
from tidemark.llm.text import Texts, texts, windows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TREES = 200
TREE_ROWS = 256
MAX_GOOD_REJECTED = 0.002  # share of labelled good documents that the threshold may reject
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_digits"]

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
_LETTER_START = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a code point


def _repeats(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which of them are not the first there."""
    order = np.lexsort((values, rows))
    again = np.zeros(len(values), bool)
    again[1:] = (values[order][1:] == values[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    shared = again.copy()
    shared[:-1] |= again[1:]
    out = np.zeros((2, len(values)), bool)
    out[:, order] = shared, again
    return out[0], out[1]


def _counts(part: Texts) -> list[np.ndarray]:
    """The columns of ``STATISTICS`` for each text."""
    n = len(part)

    def per_text(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[part.offsets[1:]] - sums[part.offsets[:-1]]

    starts, ends = part.words()
    rows = part.rows(starts)
    hashes = part.hashes(starts, ends)
    words = np.bincount(rows, minlength=n)

    inside = np.zeros(len(part.data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    if len(starts):  # a word that ends where the next text's first begins cancels out above
        inside = np.cumsum(inside)
    chars = per_text((inside[:-1] > 0) & _LETTER_START[part.data])

    line_starts, line_ends = part.spans(part.data != 10)
    first_word = np.searchsorted(starts, line_starts)
    held = first_word < len(starts)
    held[held] = starts[first_word[held]] < line_ends[held]
    line_starts, line_ends = line_starts[held], line_ends[held]
    line_rows = part.rows(line_starts)
    _, again = _repeats(part.hashes(line_starts, line_ends), line_rows)

    grams, at = windows(hashes, rows, 3)
    repeated, _ = _repeats(grams, rows[at])
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[at[repeated] + k] = True
    return [
        words,
        chars,
        per_text(_SYMBOL[part.data]),
        np.bincount(line_rows[again], minlength=n),
        np.bincount(rows[covered], minlength=n),
        per_text(_DIGIT[part.data]),
    ]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column(1)):
            columns = [pa.array(c, pa.int64()) for c in _counts(part)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), *columns], names=["id", *STATISTICS])


def rule_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and the counts in ``STATISTICS`` of every text; null texts count as empty.

    ``word_chars``: code points in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_dup_lines``: lines with a word that equal an earlier line of the text;
    ``n_repeat_words``: words in three-word runs that the text holds more than once.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(_measure, f"id {id_type}, " + ", ".join(f"{c} long" for c in STATISTICS))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """How far each document's statistics lie beyond the range of ordinary prose: the
    mean word length outside 3 to 10, more than one symbol in ten words, digits that
    are over a fifth of the characters, over a third of the words in repeated runs, and more than three lines
    that repeat others. Within the ranges nothing is odd."""
    c = {k: np.asarray(v, float) for k, v in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    length = c["word_chars"] / words
    return np.stack(
        [
            np.maximum(length - 10, 0) + np.maximum(3 - length, 0),
            np.log1p(100 * np.maximum(c["n_symbols"] / words - 0.1, 0)),
            np.maximum(c["n_digits"] / chars - 0.2, 0),
            np.maximum(c["n_repeat_words"] / words - 1 / 3, 0),
            np.log1p(np.maximum(c["n_dup_lines"] - 3, 0)),
        ],
        axis=1,
    )


class IsolationForest:
    """Trees of random splits, each over ``rows`` random rows, as flat arrays.

    Node ``i`` sends a row to ``2 i + 1`` or ``2 i + 2``; ``path`` is the expected path
    length of a row that ends there.
    """

    def __init__(self, x: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 11):
        rng = np.random.default_rng(seed)
        rows = min(rows, len(x))
        self.depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.column = np.full((trees, nodes), -1, np.int16)
        self.cut = np.zeros((trees, nodes))
        self.path = np.zeros((trees, nodes))
        self.scale = self._mean_path(rows) or 1.0
        for tree in range(trees):
            todo = [(0, 0, x[rng.choice(len(x), rows, replace=False)])]
            while todo:
                node, depth, held = todo.pop()
                low, high = (held.min(0), held.max(0)) if len(held) else (np.zeros(x.shape[1]),) * 2
                splits = np.flatnonzero(low < high)
                if depth == self.depth or not len(splits):
                    self.path[tree, node] = depth + self._mean_path(len(held))
                    continue
                column = rng.choice(splits)
                cut = rng.uniform(low[column], high[column])
                self.column[tree, node], self.cut[tree, node] = column, cut
                left = held[:, column] < cut
                todo += [(2 * node + 1, depth + 1, held[left]), (2 * node + 2, depth + 1, held[~left])]

    @staticmethod
    def _mean_path(n: int) -> float:
        """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, 0 to 1; near 0.5 and below is ordinary."""
        total = np.zeros(len(x))
        at_row = np.arange(len(x))
        for column, cut, path in zip(self.column, self.cut, self.path, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                c = column[node]
                node = np.where(c < 0, node, 2 * node + np.where(x[at_row, c] < cut[node], 1, 2))
            total += path[node]
        return 2 ** (-total / len(self.path) / self.scale)


def _score(forest: IsolationForest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features({k: batch.column(k).to_numpy(zero_copy_only=False) for k in STATISTICS})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(x))], names=[*batch.schema.names, "anomaly"])

    return run


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has the id column and ``quality``, 1 for good documents. The forest is
    grown on ``TREES * TREE_ROWS`` labelled rows at most, taken by a hash of the id. The
    threshold rejects the most bad labelled documents while it rejects no more than
    ``MAX_GOOD_REJECTED`` of the good ones; all labelled rows count. Without good and bad
    labels nothing is called an anomaly.

    Returns the id, ``STATISTICS``, ``anomaly``, ``base_failed`` (too few words or too many
    repeated) and ``kept``. Null and empty texts have no words, so they fail.
    """
    spark = docs.sparkSession
    measured = stored(rule_statistics(docs, id_column, text_column), "statistics")
    labels = labels.where(F.col("quality").isin(0, 1)).select(F.col(id_column).alias("id"), "quality").dropDuplicates(["id"])
    # Documents that the plain rules reject need no forest, and teach it nothing.
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    known = measured.where(~failed).join(labels, "id")
    sample = known.orderBy(F.xxhash64("id"), "id").limit(TREES * TREE_ROWS).toPandas()
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in measured.schema)
    if sample["quality"].nunique() < 2:
        scored = measured.withColumn("anomaly", F.lit(0.0))
        threshold = 2.0
    else:
        forest = IsolationForest(features(sample))
        scored = stored(measured.mapInArrow(_score(forest), f"{types}, anomaly double"), "scored")
        steps = (
            scored.where(~failed).join(labels, "id").groupBy(F.floor(F.col("anomaly") * 1000).alias("step"))
            .agg(F.sum("quality").alias("good"), F.count("*").alias("rows")).orderBy(F.desc("step")).toPandas()
        )  # a thousand rows at most
        allowed = steps["good"].cumsum() <= MAX_GOOD_REJECTED * steps["good"].sum()
        useful = steps[allowed & (steps["rows"] > steps["good"])]
        threshold = useful["step"].min() / 1000 if len(useful) else 2.0
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < threshold)
    ).withColumnRenamed("id", id_column)


def document_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Rule statistics of all documents, and which to keep."""
    return judge(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
