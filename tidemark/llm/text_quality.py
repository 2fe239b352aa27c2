"""Quality scores from hashed word n-grams.

A logistic regression over hashed single words and word pairs, learned one document at
a time by follow-the-regularised-leader updates, which keep most weights at zero.
Scores are sparse dot products of a document's features with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import FOLDED, Texts, texts, windows

BITS = 20  # features are hashed into 2**BITS weights
MAX_TRAINING_ROWS = 20_000  # labelled documents to learn from, at most
UPDATES = 40_000  # documents that the model sees; few rows are passed over the more often
MAX_PASSES = 20


_LETTER = np.ones(256, bool)  # letters, digits and every byte of other scripts
_LETTER[:128] = [chr(b).isalnum() for b in range(128)]
_SIGN = ~_LETTER
_SIGN[[9, 10, 11, 12, 13, 32]] = False


def feature_lists(part: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the slots of its words and word pairs, and their values, of length 1 together.

    A run of letters and digits is a word, and so is a run of other signs. A word that
    follows itself makes the same pair whatever word it is.
    """
    spans = [part.spans(mask[part.data]) for mask in (_LETTER, _SIGN)]
    starts, ends = (np.concatenate(x) for x in zip(*spans, strict=True))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    rows = part.rows(starts)
    words = part.hashes(starts, ends, FOLDED)
    pairs, at = windows(words, rows, 2)
    pairs[words[at] == words[at + 1]] = 0
    slots = (np.concatenate([words, pairs]) >> np.uint64(64 - BITS)).astype(np.int64)
    owner = np.concatenate([rows, rows[at]])
    order = np.argsort(owner, kind="stable")
    slots, borders = slots[order], np.searchsorted(owner[order], np.arange(len(part) + 1))
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        slot, count = np.unique(slots[a:b], return_counts=True)
        value = np.log1p(count)
        yield slot, value / max(float(np.sqrt(value @ value)), 1e-9)


class Ftrl:
    """Logistic regression with per-weight learning rates and an L1 penalty.

    Slot 2**BITS is the bias, which carries no penalty.
    """

    def __init__(self, rate: float = 0.5, l1: float = 0.05, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, slots: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / (1 / self.rate + np.sqrt(n) / self.rate + self.l2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        slots, values = np.append(slots, 1 << BITS), np.append(values, 1.0)
        weights = self.weights(slots)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        grown = self.n[slots] + gradient**2
        self.z[slots] += gradient - (np.sqrt(grown) - np.sqrt(self.n[slots])) / self.rate * weights
        self.n[slots] = grown


def train(rows: list[tuple[str, int]]) -> tuple[np.ndarray, float]:
    """Weights and bias from texts and their 0/1 labels. Without rows of both
    labels the weights are zero and the bias follows the labels there are."""
    labels = np.array([label for _, label in rows], float)
    if not len(rows) or labels.min() == labels.max():
        return np.zeros(1 << BITS), 0.0 if not len(rows) else float(4 * labels[0] - 2)
    model = Ftrl()
    found = [f for part in texts(pa.array([text for text, _ in rows], pa.string())) for f in feature_lists(part)]
    for k in range(min(MAX_PASSES, max(1, UPDATES // len(rows)))):
        for i in np.random.default_rng(k).permutation(len(rows)):
            model.learn(*found[i], rows[i][1])
    weights = model.weights(slice(None))
    return weights[:-1], float(weights[-1])


def _score(shared, bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, values = shared.value
        weights = np.zeros(1 << BITS)
        weights[slots] = values
        for batch in batches:
            for part in texts(batch.column(1)):
                sums = np.array([weights[slot] @ value for slot, value in feature_lists(part)])
                scores = 1 / (1 + np.exp(-np.clip(sums + bias, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), pa.array(scores)], names=["id", "score"])

    return run


def score_texts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` of every text: how likely it is labelled 1.

    ``labels`` has the id column and ``label`` (0 or 1; others are passed over). The model learns
    from ``MAX_TRAINING_ROWS`` of them at most, taken by a hash of the id, and sees nothing
    of a document but its text. Null and empty texts get the score of a text without words.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col("label").isin(0, 1)).select(F.col(id_column).alias("id"), "label").dropDuplicates(["id"])
    chosen = labels.orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_ROWS)
    texts_ = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def fit(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(text or "", label) for batch in rows for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        weights, bias = train(held)
        slots = np.append(np.flatnonzero(weights), 1 << BITS)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.append(weights, bias)[slots])], names=["slot", "weight"])

    # The rows are bounded above, so their ids fit a broadcast and their texts one task.
    sample = texts_.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id").select("text", "label").coalesce(1)
    model = sample.mapInArrow(fit, "slot long, weight double").toPandas()
    bias = float(model.loc[model["slot"] == 1 << BITS, "weight"].sum())
    model = model[model["slot"] < 1 << BITS]
    shared = spark.sparkContext.broadcast((model["slot"].to_numpy(), model["weight"].to_numpy()))
    id_type = docs.schema[id_column].dataType.simpleString()
    return texts_.mapInArrow(_score(shared, bias), f"id {id_type}, score double").withColumnRenamed("id", id_column)


def held_out(id_: Column) -> Column:
    """The third of the ids that no model learns from."""
    return F.crc32(id_.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_texts(spark.read.parquet(f"{tables}/documents.parquet"), labels.withColumnRenamed("quality", "label"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
