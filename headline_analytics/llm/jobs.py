"""Jobs over a folder of corpus tables: ``job(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm import (
    bpe_codec,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_counts,
    toxicity,
    url_filters,
    vector_search,
)
from headline_analytics.llm.intermediate import written
from headline_analytics.llm.url_filters import SiteRule

CONTEXT_TOKENS = 4096
TOXIC_FROM = 0.7
SITE_RULES = [
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of all documents, with the verdict of the prose policy."""
    ledger = quality_rules.rule_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(F.col("failed"), quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(F.col("failed"), quality_rules.PROSE_POLICY).alias("kept"),
        "n_lines", "n_stutter_words", "failed",
    )


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    cut = repeated_passages.cut_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicate documents that each document belongs to."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and SentencePiece tokens of each document, and whether it exceeds the context."""
    documents = _table(spark, folder, "documents")
    n_tokens = token_counts.token_counter(documents, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    encoded = bpe_codec.decode(bpe_codec.encode(_table(spark, folder, "documents"), file), file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vector_search.exact_top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; a third of the ids never supplies labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    score = toxicity.toxicity_score(spark.sparkContext, toxicity.fit(documents, labels.where(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, with sources as hosts and their languages as paths."""
    rows = _table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), F.col("source").alias("host"), F.col("lang").alias("path"), quality_classifier.text_traits("text").alias("traits")
    )
    labels = _table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    judged = quality_classifier.with_quality(written(rows, "document-traits"), labels)
    return judged.select(F.col("id").alias("doc_id"), "evidence", "prior", "quality", "kept")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules or else by its terms."""
    pages = _table(spark, folder, "pages").select("page_id", url_filters.url_host(F.col("url")).alias("host"), url_filters.url_path(F.col("url")).alias("path"), url_filters.url_terms()("url").alias("terms"))
    rule = url_filters.fitting_rule(F.col("host"), F.col("path"), SITE_RULES)
    return pages.select(
        "page_id", "host", "path", rule["name"].alias("rule"), F.coalesce(rule["verdict"], url_filters.term_verdict(F.col("terms"))).alias("verdict"), "terms"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in batches of padded token sequences."""
    documents = _table(spark, folder, "documents")
    n_tokens = token_counts.token_counter(documents, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return packing.pack(documents, n_tokens("text"))
