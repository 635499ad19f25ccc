"""Topic model: tokens, stop words, hashed vectors, idf weights and clustering laws."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF, StopWordsRemover
from headline_analytics.plans import topic_jobs

from .oracle import assert_matches_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_topic_tokens_match_sql(spark, data_root, size):
    f = os.path.join(data_root, size)
    assert_matches_sql(topic_jobs.topic_tokens(spark, f), f, topic_jobs.TOPIC_TOKENS_SQL)


def test_stop_words_removed_ignoring_case(spark, folder):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(stop) == 181
    raw = {r.title: r.words_raw for r in topic_jobs.topic_tokens(spark, folder).collect()}
    for r in topic_jobs.topic_stop_word_removal(spark, folder).collect():
        assert r.words == [t for t in raw[r.title] if t.lower() not in stop]


def test_term_frequency_vectors(spark, folder):
    words = {r.title: r.words for r in topic_jobs.topic_stop_word_removal(spark, folder).collect()}
    tf = HashingTF(numFeatures=1000)
    rows = topic_jobs.term_frequency_vectors(spark, folder).collect()
    assert len(rows) == len(words)
    for r in rows[:300]:
        expected = Counter(tf.indexOf(w) for w in words[r.title])
        got = {int(i): v for i, v in zip(r.raw_features.indices, r.raw_features.values)}
        assert got == expected
        assert r.raw_features.size == 1000


def test_tfidf_weights(spark, folder):
    tf_rows = {r.title: r.raw_features for r in topic_jobs.term_frequency_vectors(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/headlines.parquet").filter("title IS NOT NULL").groupBy("title").count()
    n_docs, df = 0, Counter()
    for r in docs.collect():
        n_docs += r["count"]
        for i in tf_rows[r.title].indices:
            df[int(i)] += r["count"]
    for r in topic_jobs.tfidf_vectors(spark, folder).collect()[:300]:
        raw = tf_rows[r.title]
        for i, v in zip(raw.indices, raw.values):
            assert math.isclose(r.features[int(i)], v * math.log((n_docs + 1) / (df[int(i)] + 1)), rel_tol=1e-9)
