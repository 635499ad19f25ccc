"""Jobs of the topic model: features, fitting, clustering and per-topic reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import keywords, summaries, topics, topk
from ..operators.summaries import Generator
from ..sources import landed, tables, workspace

CLUSTERED_DDL = "source string, title string, url string, ts timestamp, cluster int"


def _headlines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.headlines(spark, folder).select("source", "title", "url", "ts")


def topic_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lower-case tokens of each distinct title, as the topic model sees them."""
    return topics.topic_tokens(_headlines(spark, folder).select("title"))


TOPIC_TOKENS_SQL = """
WITH t AS (SELECT DISTINCT title FROM headlines WHERE title IS NOT NULL),
s AS (SELECT title, lower(title) AS low,
             string_split_regex(lower(title), '[ \\t\\n\\x0B\\f\\r]') AS toks,
             length(regexp_extract(lower(title), '[ \\t\\n\\x0B\\f\\r]*$')) AS n_trailing
      FROM t)
SELECT title,
       CASE WHEN low <> '' AND n_trailing = length(low) THEN []::VARCHAR[]
            ELSE list_slice(toks, 1, len(toks) - n_trailing) END AS words_raw
FROM s
"""


def topic_stop_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each distinct title without the topic model's English stop words."""
    return topics.topic_words(_headlines(spark, folder).select("title"))


def term_frequency_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed 1,000-bucket term-count vector of each distinct title."""
    return topics.term_frequencies(_headlines(spark, folder).select("title"))


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """tf-idf vector of each distinct title, weighted over all titled rows."""
    return topics.tfidf(_headlines(spark, folder).select("title"))


def fitted_model(spark: SparkSession, docs: DataFrame) -> PipelineModel | None:
    """The topic model fitted on the titled rows, or None when there are none."""
    if docs.isEmpty():
        return None
    return topics.fit_topics(docs)


def save_model(spark: SparkSession, model: PipelineModel, path: str | None = None) -> str:
    """Keep a fitted model in ``path``, or else in a new folder of this run; returns the folder."""
    path = path or workspace.run_folder(spark, "topic-model")
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """A model kept by :func:`save_model`, for labelling new rows with ``assign_topics``."""
    return PipelineModel.load(path)


def fit_topic_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit the topic centres on the headline table and keep the model in ``model_path``.  -> cluster, center."""
    docs = topics.documents(_headlines(spark, folder).select("title"))
    model = fitted_model(spark, docs)
    if model is None:
        return spark.createDataFrame([], "cluster int, center vector")
    save_model(spark, model, model_path)
    return topics.centers(spark, model)


def choose_topic_count(spark: SparkSession, folder: str) -> DataFrame:
    """How well 1 to 10 topics fit the headlines, to choose their number by.  -> topics, cost, largest."""
    docs = topics.documents(_headlines(spark, folder).select("title"))
    fits = [] if docs.isEmpty() else topics.topic_costs(docs)
    return spark.createDataFrame(fits, "topics int, cost double, largest bigint")


def clustered_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Every titled headline with its topic cluster.

    The model is fixed once fitted, so rows are labelled as they are read: a
    report that keeps few of them stores nothing.
    """
    docs = topics.documents(_headlines(spark, folder))
    model = fitted_model(spark, docs)
    return spark.createDataFrame([], CLUSTERED_DDL) if model is None else topics.assign_topics(model, docs)


def clustered_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct title with ``_weight`` (its number of rows) and its cluster.

    Rows with the same title share a cluster, so per-cluster sizes and keyword
    counts are weighted sums over distinct titles; no row is labelled one by one.
    """
    docs = topics.documents(_headlines(spark, folder).select("title"))
    model = fitted_model(spark, docs)
    if model is None:
        return spark.createDataFrame([], "title string, _weight double, cluster int")
    weighted = topics.weighted_titles(docs)
    return model.transform(weighted).select("title", "_weight", F.col("cluster").cast("int"))


def _weighted_keyword_counts(titles: DataFrame) -> DataFrame:
    words = keywords.explode_keywords(titles, keep=["cluster", "_weight"])
    return words.groupBy("cluster", "word").agg(F.sum("_weight").cast("bigint").alias("count"))


def topic_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines grouped into three topics; up to five examples per topic are kept beside them.

    The table is read once: its titled rows are stored, and the fit, the labels and
    the examples read those.
    """
    docs = topics.documents(_headlines(spark, folder))
    stored = workspace.run_folder(spark, "titled-headlines")
    docs.write.parquet(stored)
    docs = spark.read.schema(docs.schema).parquet(stored)
    model = fitted_model(spark, docs)
    if model is None:
        return spark.createDataFrame([], CLUSTERED_DDL)
    clustered = topics.assign_topics(model, docs)
    examples = workspace.run_folder(spark, "topic-examples")
    topics.cluster_examples(clustered).write.parquet(examples)
    return clustered


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines per topic cluster: the row counts of its titles, summed."""
    titles = clustered_titles(spark, folder)
    return titles.groupBy("cluster").agg(F.sum("_weight").cast("bigint").alias("size"))


def cluster_members(spark: SparkSession, folder: str, cluster_id: int = 0) -> DataFrame:
    """Source and title of every headline in one topic cluster (cluster 0 by default)."""
    return topics.cluster_members(clustered_headlines(spark, folder), cluster_id)


def cluster_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five example headlines per topic, ordered by source and title, cut to 80 characters."""
    return topics.cluster_examples(clustered_headlines(spark, folder))


def topic_clustering_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Five example headlines of each topic, cut to 80 characters.  -> cluster, source, title."""
    return cluster_examples(spark, folder).drop("rank")


def label_landed_headlines(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Landed lines with the topic that a kept model gives their titles; nothing is fitted.

    Without ``model_path`` a model is first fitted on the headline table and kept in
    a new folder.  -> file_name, line_no, source, title, cluster.
    """
    lines = landed.load_landed_headlines(tables.headline_lines(spark, folder)).drop("url", "ts")
    if model_path is None:
        model = fitted_model(spark, topics.documents(_headlines(spark, folder).select("title")))
        if model is None:  # no headline has a title, so there are no topics
            return lines.withColumn("cluster", F.lit(None).cast("int")).limit(0)
        model_path = save_model(spark, model)
    return topics.assign_topics(load_model(model_path), lines)


def cluster_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword occurrences per topic cluster, over all its rows.  -> cluster, word, count."""
    return _weighted_keyword_counts(clustered_titles(spark, folder))


def cluster_summaries(
    spark: SparkSession, folder: str, generators: Sequence[Generator] = ()
) -> DataFrame:
    """A keyword summary per topic cluster.  -> cluster, keywords, summary."""
    titles = clustered_titles(spark, folder)
    counts = _weighted_keyword_counts(titles)
    lists = topk.ranked_keywords(counts, 15, by=["cluster"])
    clusters = titles.select("cluster").distinct()
    lists = clusters.join(lists, "cluster", "left").select(
        "cluster", F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords")
    )
    return summaries.summarize(lists, generators).select("cluster", "keywords", "summary")
