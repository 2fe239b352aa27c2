"""From raw documents to training tokens.

Each stage takes the session, the documents that the one before it kept, and the folder of
the tables. Its result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.anomaly_rules import judge
from tidemark.llm.byte_bpe import encode_texts
from tidemark.llm.fuzzy_lines import drop_repeated_lines
from tidemark.llm.graph import free_name, stored
from tidemark.llm.mixing import weighted_mixture
from tidemark.llm.ngram_jaccard import ngram_jaccard_groups


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality rules reject; those without an id cannot be named and stay."""
    verdicts = judge(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.join(verdicts.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_known_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut lines that earlier documents hold, and drop documents that consist of such lines."""
    left = drop_repeated_lines(docs).where("n_dropped_lines = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = ngram_jaccard_groups(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take every document as often as the mixture of sources asks, which may be not at all."""
    row = free_name(docs, "_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")  # some documents have no id, or share one
    copies = weighted_mixture(numbered, row_column=row).where("copies > 0").select(F.col("row").alias(row), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return numbered.join(copies, row).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace texts by their token ids."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_known_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
