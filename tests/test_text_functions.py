"""Keyword tokenisation, time parsing and summary text on small rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from headline_analytics.functions.text import DEFAULT_STOP_WORDS, keywords, tokenize
from headline_analytics.operators.keywords import keyword_counts


def test_stop_list_has_81_words():
    assert len(DEFAULT_STOP_WORDS) == 81 == len(set(DEFAULT_STOP_WORDS))


def test_keyword_cases(spark):
    # Made-up titles for the test, each with its expected keywords.
    rows = [
        ("Mayor's well-known plan", ["mayors", "wellknown", "plan"]),
        ("Café prices up 12%", ["caf", "prices"]),
        ("U.S. and EU say no", []),
        ("What's new? It's here", ["whats"]),
        (" red  red ", ["red", "red"]),
        ("2024 !!!", []),
        ("glued\u00a0words apart", ["gluedwords", "apart"]),
        ("tab\tand\x0bvertical\x0cfeed", ["tab", "vertical", "feed"]),
    ]
    df = spark.createDataFrame([(t,) for t, _ in rows] + [(None,)], "title string")
    got = {r.title: r.kw for r in df.select("title", keywords("title").alias("kw")).collect()}
    for title, expected in rows:
        assert got[title] == expected, title
    assert got[None] is None
    toks = df.filter(F.col("title") == " red  red ").select(tokenize("title").alias("t")).first().t
    assert toks == ["", "red", "red", ""]
    counts = {r.word: r["count"] for r in keyword_counts(df).collect()}
    assert counts["red"] == 2 and "and" not in counts and "us" not in counts
