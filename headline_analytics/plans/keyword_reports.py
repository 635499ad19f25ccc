"""Jobs that count, rank and profile the keywords of headline titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import keywords as keyword_list
from ..operators import keywords, report, sketches, topk, trending
from ..sources import tables
from .sql_text import KEYWORD_OCCURRENCES_SQL, STOP_WORD_LIST_SQL


def _titles(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return tables.headlines(spark, folder).select("title", *extra)


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every keyword over all titles (the whole vocabulary)."""
    return keywords.keyword_counts(_titles(spark, folder))


KEYWORD_COUNTS_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL}
SELECT word, count(*) AS count FROM keyword_occurrences GROUP BY word
"""


def keyword_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword occurrences per source; null source is its own group."""
    return keywords.keyword_counts(_titles(spark, folder, "source"), by=["source"]).select(
        "source", "word", "count"
    )


KEYWORD_COUNTS_BY_SOURCE_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL}
SELECT source, word, count(*) AS count FROM keyword_occurrences GROUP BY source, word
"""


def source_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """How alike the vocabulary of each pair of sources is, to tell who covers the same stories.

    Sources meet on the words they share, so a pair without any is left out; there
    are few sources, however many headlines they have.  -> source_a, source_b, shared, similarity.
    """
    return keywords.source_similarity(keyword_counts_by_source(spark, folder))


SOURCE_SIMILARITY_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
counted AS (SELECT source, word, count(*) AS n FROM keyword_occurrences WHERE source IS NOT NULL GROUP BY source, word),
lengths AS (SELECT source, sqrt(sum(n * n)) AS length FROM counted GROUP BY source)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared,
       least(sum(a.n * b.n) / (any_value(la.length) * any_value(lb.length)), 1.0) AS similarity
FROM counted a JOIN counted b ON a.word = b.word AND a.source < b.source
JOIN lengths la ON la.source = a.source JOIN lengths lb ON lb.source = b.source
GROUP BY a.source, b.source
"""


def keyword_source_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword: how many sources use it and how often it occurs overall."""
    return keywords.keyword_source_spread(_titles(spark, folder, "source"))


KEYWORD_SOURCE_SPREAD_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL}
SELECT word, count(DISTINCT source) AS sources, count(*) AS count
FROM keyword_occurrences GROUP BY word
"""


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword: rows whose title contains it, and all its occurrences."""
    return keywords.term_document_frequency(_titles(spark, folder))


TERM_DOCUMENT_FREQUENCY_SQL = f"""
WITH headlines AS (SELECT row_number() OVER () AS doc_id, * FROM headlines),
{KEYWORD_OCCURRENCES_SQL}
SELECT word, count(DISTINCT doc_id) AS docs, count(*) AS count
FROM keyword_occurrences GROUP BY word
"""


def title_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct title with its keyword list in order of appearance."""
    titles = _titles(spark, folder).filter(F.col("title").isNotNull()).distinct()
    return titles.select("title", keyword_list("title").alias("keywords"))


TITLE_KEYWORDS_SQL = f"""
SELECT title,
       list_filter(string_split_regex(
           regexp_replace(lower(title), '[^a-z \\t\\n\\x0B\\f\\r]', '', 'g'),
           '[ \\t\\n\\x0B\\f\\r]+'),
         lambda w: length(w) >= 3 AND NOT list_contains([{STOP_WORD_LIST_SQL}], w)) AS keywords
FROM (SELECT DISTINCT title FROM headlines WHERE title IS NOT NULL)
"""


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most mentioned keywords: rank, word, count."""
    return topk.top_keywords(keyword_counts(spark, folder), 15)


TOP_KEYWORDS_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
c AS (SELECT word, count(*) AS count FROM keyword_occurrences GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 15
"""


def top_keywords_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most mentioned keywords of each source (null source included)."""
    counts = keywords.keyword_counts(_titles(spark, folder, "source"), by=["source"])
    return topk.top_keywords(counts, 15, by=["source"])


TOP_KEYWORDS_PER_SOURCE_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
c AS (SELECT source, word, count(*) AS count FROM keyword_occurrences GROUP BY source, word),
r AS (SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY count DESC, word) AS INTEGER) AS rank,
             word, count FROM c)
SELECT * FROM r WHERE rank <= 15
"""


def top_keywords_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most mentioned keywords of each one-hour event-time window."""
    counts = trending.keyword_window_counts(_titles(spark, folder, "ts"))
    return topk.top_keywords(counts, 15, by=["window_start"])


TOP_KEYWORDS_PER_HOUR_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
c AS (SELECT date_trunc('hour', ts) AS window_start, word, count(*) AS count
      FROM keyword_occurrences WHERE ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT window_start,
             CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS rank,
             word, count FROM c)
SELECT * FROM r WHERE rank <= 15
"""


def keyword_companions(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the top 15 keywords, the headlines it shares with every other keyword."""
    titles = _titles(spark, folder)
    top = topk.ranked_keywords(keywords.keyword_counts(titles), 15).first()["keywords"]
    return keywords.keyword_companions(titles, top)


KEYWORD_COMPANIONS_SQL = f"""
WITH headlines AS (SELECT row_number() OVER () AS doc_id, * FROM headlines),
{KEYWORD_OCCURRENCES_SQL},
t AS (SELECT word FROM keyword_occurrences GROUP BY word ORDER BY count(*) DESC, word LIMIT 15),
d AS (SELECT DISTINCT doc_id, word FROM keyword_occurrences)
SELECT a.word AS keyword, b.word AS companion, count(*) AS headlines
FROM t JOIN d a ON a.word = t.word JOIN d b ON b.doc_id = a.doc_id AND b.word <> a.word
GROUP BY a.word, b.word
"""


def keyword_table(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's top-10 table: rank, Keyword, Mentions."""
    return report.keyword_table(top_keywords(spark, folder), 10)


KEYWORD_TABLE_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
c AS (SELECT word, count(*) AS count FROM keyword_occurrences GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank,
       word AS "Keyword", count AS "Mentions"
FROM c ORDER BY count DESC, word LIMIT 10
"""


def ranked_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The top 15 keywords as one ordered list, the input of summaries."""
    return topk.ranked_keywords(keyword_counts(spark, folder), 15)


RANKED_KEYWORDS_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
c AS (SELECT word, count(*) AS count FROM keyword_occurrences GROUP BY word),
t AS (SELECT word, count FROM c ORDER BY count DESC, word LIMIT 15)
SELECT coalesce(list(word ORDER BY count DESC, word), []::VARCHAR[]) AS keywords FROM t
"""


def trending_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyword's hourly mentions against the hour before."""
    return trending.trending_keywords(_titles(spark, folder, "ts"))


TRENDING_KEYWORDS_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
c AS (SELECT date_trunc('hour', ts) AS window_start, word, count(*) AS count
      FROM keyword_occurrences WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT c.window_start, c.word, c.count,
       coalesce(p.count, 0) AS previous_count,
       c.count - coalesce(p.count, 0) AS change
FROM c LEFT JOIN c p ON p.word = c.word AND p.window_start = c.window_start - INTERVAL 1 HOUR
"""


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct keywords (HyperLogLog++, 2% relative error)."""
    return sketches.vocabulary_size(keywords.explode_keywords(_titles(spark, folder)), rsd=0.02)


def approx_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyword with a count-min estimate that never undercounts."""
    return sketches.approx_word_counts(
        keywords.explode_keywords(_titles(spark, folder)), epsilon=0.001, delta=0.01
    )
