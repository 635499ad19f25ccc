"""Prepare a corpus for training: each stage works on what the one before kept.

A stage takes (spark, docs, tables_folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm import near_duplicates, packing, quality_classifier, quality_rules, repeated_passages, token_counts
from headline_analytics.llm.intermediate import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    rows = docs.select(
        row, F.col("doc_id").alias("id"), F.col("source").alias("host"), F.col("lang").alias("path"), quality_classifier.text_traits("text").alias("traits")
    )
    labels = spark.read.parquet(f"{tables_folder}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return quality_classifier.with_quality(written(rows, "document-traits"), labels).where("kept").select("row.*")


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; lengths follow the new texts."""
    cut = repeated_passages.without_repeats(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Places of all token sequences in padded batches."""
    n_tokens = token_counts.token_counter(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return packing.pack(docs, n_tokens("text"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_folder), name)
    return docs
