from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from headline_analytics.llm import toxicity, url_filters, vector_search
from headline_analytics.llm.url_filters import SiteRule


def test_held_out_texts_are_told_apart(spark):
    """Texts made up for the test: neutral words, some with invented insults."""
    make = random.Random(2)
    neutral = ["".join(make.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        words = make.choices(neutral, k=60)
        if i % 4 == 0:
            words[make.randrange(60)] = make.choice(["Grumbug,", "snorfle", "blatherskite!"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    texts = spark.createDataFrame([*rows, (None, None, None), (-1, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(texts, texts.where("doc_id < 400").select("doc_id", "toxic"))
    assert len(model.places) < 500
    score = toxicity.toxicity_score(spark.sparkContext, model)
    found = texts.select("toxic", "doc_id", score("text").alias("score")).collect()
    assert all(0 <= row.score <= 1 for row in found)
    held_out = [row for row in found if (row.doc_id or 0) >= 400]
    assert np.mean([(row.score >= 0.5) == row.toxic for row in held_out]) > 0.97


def test_no_labels_give_an_even_score(spark):
    texts = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    model = toxicity.fit(texts, spark.createDataFrame([], "doc_id long, toxic int"))
    assert texts.select(toxicity.toxicity_score(spark.sparkContext, model)("text")).first()[0] == 0.5


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://WWW.Example.com/en/1?x=/es/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://a.example.com/en/1#t", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://x.net/es/free", "x.net", "/es/free", "net/es/", "block"),
        ("http://example.com?q", "example.com", "", None, "allow"),
        ("http://a.org/free-PORN/1", "a.org", "/free-PORN/1", None, "block"),
        ("http://a.org/popcorn/essex", "a.org", "/popcorn/essex", None, "allow"),
        ("http://a.org/casino-casino", "a.org", "/casino-casino", None, "allow"),
        ("http://a.org/casino/bonus", "a.org", "/casino/bonus", None, "block"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_verdicts(spark, url, host, path, rule, verdict):
    rules = [SiteRule("allow", "com"), SiteRule("block", "example.com", "/en/"), SiteRule("allow", "www.example.com", "/en/"), SiteRule("block", "net", "/es/")]
    row = spark.createDataFrame([(url,)], "url string").select(
        url_filters.url_host(F.col("url")).alias("host"), url_filters.url_path(F.col("url")).alias("path"), url_filters.url_terms()("url").alias("terms")
    )
    found = url_filters.fitting_rule(F.col("host"), F.col("path"), rules)
    got = row.select("host", "path", found["name"], F.coalesce(found["verdict"], url_filters.term_verdict(F.col("terms")))).first()
    assert tuple(got) == (host, path, rule, verdict)


def _nearest(rows, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    for q in whole:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("large", [1.0, 1e5])
def test_top_k_matches_all_scores(spark, monkeypatch, large):
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", 400)
    make = np.random.default_rng(5)
    rows = [(i, (make.normal(size=6).round(1) * large).tolist()) for i in range(70)] + [(i, [0.5 * large] * 6) for i in range(70, 90)]
    odd = [(200, None), (205, [1.0, None] * 3), (210, [math.nan] * 6), (215, [math.inf] * 6), (None, [1.0] * 6), (221, [1.0])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.exact_top_k(vectors, F.col("vec_id") % 5 == 0, 4)
    assert sorted(map(tuple, found.collect())) == sorted(_nearest(rows, 4))


def test_top_k_of_totals_near_64_bits(spark, monkeypatch):
    """Large whole numbers that floating point would round, with many totals close to the cutoff."""
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", 400)
    make = random.Random(6)
    rows = [(i, [(make.choice([1, 1, 1, -1]) * (2**29 - make.getrandbits(9))) / 1024 for _ in range(8)]) for i in range(90)]
    found = vector_search.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), F.col("vec_id") % 5 == 0, 4)
    expected = sorted(_nearest(rows, 4))
    assert max(abs(score) for *_, score in expected) > 2**60
    assert sorted(map(tuple, found.collect())) == expected


def test_top_k_with_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 0.5])], "vec_id long, embedding array<float>")
    found = vector_search.exact_top_k(vectors, F.col("vec_id") == 0)
    assert [tuple(row) for row in found.collect()] == [(0, 1, 1, 3 * 1024 * 1024)]
    assert vector_search.exact_top_k(vectors.where("false"), F.col("vec_id") == 0).count() == 0
