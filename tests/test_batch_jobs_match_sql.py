"""Every batch job with a plain-SQL statement of its result agrees with that SQL.

Runs at sf0.01 and on the ``odd`` tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from headline_analytics.plans import article_reports, headline_counts, keyword_reports

from .oracle import assert_matches_sql

JOBS = [
    (headline_counts.source_counts, headline_counts.SOURCE_COUNTS_SQL),
    (headline_counts.hourly_window_counts, headline_counts.HOURLY_WINDOW_COUNTS_SQL),
    (headline_counts.source_hour_matrix, headline_counts.SOURCE_HOUR_MATRIX_SQL),
    (headline_counts.rank_sources, headline_counts.RANK_SOURCES_SQL),
    (headline_counts.volume_timeline, headline_counts.VOLUME_TIMELINE_SQL),
    (headline_counts.dashboard_overview, headline_counts.DASHBOARD_OVERVIEW_SQL),
    (headline_counts.corpus_size, headline_counts.CORPUS_SIZE_SQL),
    (keyword_reports.keyword_counts, keyword_reports.KEYWORD_COUNTS_SQL),
    (keyword_reports.keyword_counts_by_source, keyword_reports.KEYWORD_COUNTS_BY_SOURCE_SQL),
    (keyword_reports.source_similarity, keyword_reports.SOURCE_SIMILARITY_SQL),
    (headline_counts.watermark_dropped_rows, headline_counts.WATERMARK_DROPPED_ROWS_SQL),
    (headline_counts.correct_live_windows, headline_counts.CORRECT_LIVE_WINDOWS_SQL),
    (keyword_reports.keyword_source_spread, keyword_reports.KEYWORD_SOURCE_SPREAD_SQL),
    (keyword_reports.term_document_frequency, keyword_reports.TERM_DOCUMENT_FREQUENCY_SQL),
    (keyword_reports.title_keywords, keyword_reports.TITLE_KEYWORDS_SQL),
    (keyword_reports.top_keywords, keyword_reports.TOP_KEYWORDS_SQL),
    (keyword_reports.top_keywords_per_source, keyword_reports.TOP_KEYWORDS_PER_SOURCE_SQL),
    (keyword_reports.top_keywords_per_hour, keyword_reports.TOP_KEYWORDS_PER_HOUR_SQL),
    (keyword_reports.keyword_table, keyword_reports.KEYWORD_TABLE_SQL),
    (keyword_reports.ranked_keywords, keyword_reports.RANKED_KEYWORDS_SQL),
    (keyword_reports.keyword_companions, keyword_reports.KEYWORD_COMPANIONS_SQL),
    (keyword_reports.trending_keywords, keyword_reports.TRENDING_KEYWORDS_SQL),
    (article_reports.article_counts, article_reports.ARTICLE_COUNTS_SQL),
    (article_reports.story_lifecycle, article_reports.STORY_LIFECYCLE_SQL),
    (article_reports.title_revisions, article_reports.TITLE_REVISIONS_SQL),
    (article_reports.deduplicate_sightings, article_reports.DEDUPLICATE_SIGHTINGS_SQL),
    (article_reports.article_keyword_counts, article_reports.ARTICLE_KEYWORD_COUNTS_SQL),
    (article_reports.daily_source_report, article_reports.DAILY_SOURCE_REPORT_SQL),
    (article_reports.event_time_lateness, article_reports.EVENT_TIME_LATENESS_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, size, job, sql):
    folder = os.path.join(data_root, size)
    assert_matches_sql(job(spark, folder), folder, sql)
