"""The stages from documents to tokens, on documents made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.byte_bpe import decode_tokens

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ne", "su") for b in ("r", "t", "v", "nd", "sh") for c in ("a", "en", "il", "o", "um")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, _text string"  # the last two clash with inner names


def prose(seed: int, n: int = 90) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good documents, near copies, a shared line, junk, and odd rows: no text, no id, one id for two documents."""
    folder = str(tmp_path_factory.mktemp("tables"))
    shared = prose(500, 30)
    texts = [(k, f"{prose(k)}\n{shared}") for k in range(40)]
    texts += [(100 + k, " ".join(w + "%%%" for w in prose(k).split())) for k in range(20)]
    texts += [(300, None), (301, ""), (None, prose(600)), (None, prose(601)), (302, prose(602)), (302, prose(603))]
    rows = [(k, text, "en", "ab"[n % 2] if n % 9 else None, None if text is None else len(text), "r", "t") for n, (k, text) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k < 100), 0) for k, _ in texts if k is not None and k < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, tables)
    assert good.columns == docs.columns and set(range(40)) | {None, 302} <= ids(good) and not ids(good) & set(range(100, 120))

    cut = stages["line dedup"](spark, docs, tables)
    assert cut.columns == docs.columns and ids(cut) == ids(docs) - set(range(100, 120))  # the words of these are in earlier lines
    texts = {r.doc_id: r for r in cut.collect()}
    assert "\n" in texts[0].text and all("\n" not in texts[k].text and texts[k].n_chars == len(texts[k].text) for k in range(1, 40))

    copies = docs.where("doc_id < 20").unionByName(docs.where("doc_id < 10").withColumn("doc_id", F.col("doc_id") + 1000))
    assert ids(stages["n-gram Jaccard join"](spark, copies, tables)) == set(range(20))

    mixed = stages["source mixing"](spark, docs, tables)
    assert mixed.columns == docs.columns and ids(mixed) <= ids(docs)
    nameless = docs.where("doc_id is null or doc_id = 302").withColumn("source", F.lit("a"))
    taken = {r.text: r["count"] for r in stages["source mixing"](spark, nameless, tables).groupBy("text").count().collect()}
    assert 5 <= sum(taken.values()) <= 7 and len(taken) == 4  # each of the four once or twice, a half more in all


def test_from_documents_to_tokens(spark, tables):
    tokens = corpus_pipeline.run(spark, tables)
    assert "text" not in tokens.columns and tokens.count() > 40
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    known = "\n".join(r.text for r in spark.read.parquet(f"{tables}/documents.parquet").where("text is not null").collect())
    for r in decode_tokens(tokens.limit(20), path).collect():
        assert r.decoded.decode() in known
