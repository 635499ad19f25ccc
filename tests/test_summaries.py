"""Keyword summaries: SQL statements of the results, and the generator chain with stub generators."""

from __future__ import annotations

import os

import pytest
from headline_analytics.operators.digest import daily_top_keywords
from headline_analytics.plans import summary_jobs

from .oracle import assert_matches_sql

JOBS = [
    (summary_jobs.keyword_summary, summary_jobs.KEYWORD_SUMMARY_SQL),
    (summary_jobs.summary_prompts, summary_jobs.SUMMARY_PROMPTS_SQL),
    (summary_jobs.fallback_summaries, summary_jobs.FALLBACK_SUMMARIES_SQL),
    (summary_jobs.source_summaries, summary_jobs.SOURCE_SUMMARIES_SQL),
    (summary_jobs.summary_provider_stats, summary_jobs.SUMMARY_PROVIDER_STATS_SQL),
    (summary_jobs.summarize_with_replies, summary_jobs.SUMMARIZE_WITH_REPLIES_SQL),
    (summary_jobs.check_summary_rules, summary_jobs.CHECK_SUMMARY_RULES_SQL),
    (summary_jobs.daily_news_digest, summary_jobs.DAILY_NEWS_DIGEST_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, size, job, sql):
    folder = os.path.join(data_root, size)
    assert_matches_sql(job(spark, folder), folder, sql)


def _lists(spark):
    rows = [
        ("a", [f"w{i}" for i in range(16)]),
        ("b", ["solo"]),
        ("c", []),
    ]
    return spark.createDataFrame(rows, "grp string, keywords array<string>")


def test_digest_counts_stories_and_shows_the_most_sighted_title(spark):
    # Made-up headlines for the test.
    rows = [("a", "Ferry ferry"), ("a", "Ferry ferry"), ("b", "Ferry ferry"), (None, "Ferry sinks"), ("a", "Ferry sails"), ("a", "Ferry sails"),
            ("a", "Ferry sails"), ("a", None)]
    day = lambda rows, d: spark.createDataFrame(rows, "source string, title string").selectExpr("*", f"TIMESTAMP '{d} 23:59:59' AS landed_at")
    headlines = day(rows, "2025-03-01").union(day([("a", "The")], "2025-03-02")).union(day([("a", None)], "2025-03-03"))
    got = {str(r.day): (r.stories, [tuple(w) for w in r.top]) for r in daily_top_keywords(headlines, 2).collect()}
    assert got == {"2025-03-01": (4, [("ferry", 6, "Ferry ferry"), ("sails", 1, "Ferry sails")]), "2025-03-02": (1, [])}
    assert daily_top_keywords(headlines.limit(0)).count() == 0
