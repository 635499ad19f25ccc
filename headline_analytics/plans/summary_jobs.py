"""Jobs that build keyword summaries: global, per source, per logged request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.summary import FALLBACK_TEMPLATE, NO_DATA_SENTENCE, PROMPT_TEMPLATE, fallback_summary
from ..operators import digest, keywords, summaries, topk
from ..operators.summaries import Generator
from ..sources import tables
from .sql_text import KEYWORD_OCCURRENCES_SQL


def _empty_words():
    return F.array().cast("array<string>")


def source_keyword_lists(headlines: DataFrame, k: int = 15) -> DataFrame:
    """Every non-null source with its top-k keywords, ranked (possibly an empty list)."""
    named = headlines.filter(F.col("source").isNotNull())
    lists = topk.ranked_keywords(keywords.keyword_counts(named, by=["source"]), k, by=["source"])
    sources = named.select("source").distinct()
    return sources.join(lists, "source", "left").select(
        "source", F.coalesce("keywords", _empty_words()).alias("keywords")
    )


def keyword_summary(
    spark: SparkSession, folder: str, generators: Sequence[Generator] = ()
) -> DataFrame:
    """One paragraph about the current top keywords, or the fallback sentence."""
    h = tables.headlines(spark, folder).select("title")
    ranked = topk.ranked_keywords(keywords.keyword_counts(h), 15)
    return summaries.summarize(ranked, generators).select("keywords", "prompt", "summary")


def summary_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The generator prompt of each source, built from its top 15 keywords."""
    lists = source_keyword_lists(tables.headlines(spark, folder).select("source", "title"))
    return summaries.summarize(lists).select("source", "keywords", "prompt")


def fallback_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The fallback sentence of each source, from its top 10 keywords."""
    lists = source_keyword_lists(tables.headlines(spark, folder).select("source", "title"))
    return lists.select("source", "keywords", fallback_summary("keywords").alias("summary"))


def source_summaries(
    spark: SparkSession, folder: str, generators: Sequence[Generator] = ()
) -> DataFrame:
    """A keyword summary per source: generators in order, else the fallback."""
    lists = source_keyword_lists(tables.headlines(spark, folder).select("source", "title"))
    return summaries.summarize(lists, generators).select("source", "keywords", "summary")


def summarize_with_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged summary request: the first usable reply, trimmed and capped, else the fallback."""
    return summaries.summarize_with_replies(
        tables.summary_replies(spark, folder),
        tables.headlines(spark, folder).select("source", "title", "ts"),
    )


def summary_provider_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per text generator: usable answers, blanks, failures and mean latency."""
    return summaries.provider_stats(tables.summary_replies(spark, folder))


def check_summary_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which rules of the prompt each usable logged reply breaks: length, one paragraph, enough topics."""
    return summaries.check_rules(
        tables.summary_replies(spark, folder),
        tables.headlines(spark, folder).select("source", "title", "ts"),
    )


def daily_news_digest(
    spark: SparkSession, folder: str, generators: Sequence[Generator] = (), answers: str | None = None
) -> DataFrame:
    """Each day's stories, top keywords with a headline behind each, and a short summary.

    With the ``answers`` folder of an earlier run, days that didn't change are not summarised again.
    """
    days = digest.daily_top_keywords(tables.headlines(spark, folder).select("source", "title", "landed_at"))
    lists = days.withColumn("keywords", F.col("top.word"))
    return summaries.summarize(lists, generators, answers=answers).select("day", "stories", "top", "summary")


_PROMPT_SQL = "printf('" + PROMPT_TEMPLATE + "', array_to_string(list_slice(keywords, 1, 15), ', '))"
_FALLBACK_SQL = (
    "CASE WHEN len(keywords) > 0 THEN printf('" + FALLBACK_TEMPLATE
    + "', array_to_string(list_slice(keywords, 1, 10), ', ')) ELSE '" + NO_DATA_SENTENCE + "' END"
)

_SOURCE_LISTS_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
c AS (SELECT source, word, count(*) AS count FROM keyword_occurrences WHERE source IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY count DESC, word) AS rank FROM c),
l AS (SELECT source, list(word ORDER BY rank) AS keywords FROM r WHERE rank <= 15 GROUP BY source),
lists AS (
  SELECT s.source, coalesce(l.keywords, []::VARCHAR[]) AS keywords
  FROM (SELECT DISTINCT source FROM headlines WHERE source IS NOT NULL) s LEFT JOIN l USING (source)
)"""

SUMMARY_PROMPTS_SQL = f"{_SOURCE_LISTS_SQL}\nSELECT source, keywords, {_PROMPT_SQL} AS prompt FROM lists"

FALLBACK_SUMMARIES_SQL = f"{_SOURCE_LISTS_SQL}\nSELECT source, keywords, {_FALLBACK_SQL} AS summary FROM lists"

SOURCE_SUMMARIES_SQL = FALLBACK_SUMMARIES_SQL

KEYWORD_SUMMARY_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
c AS (SELECT word, count(*) AS count FROM keyword_occurrences GROUP BY word),
t AS (SELECT word, count FROM c ORDER BY count DESC, word LIMIT 15),
lists AS (SELECT coalesce(list(word ORDER BY count DESC, word), []::VARCHAR[]) AS keywords FROM t)
SELECT keywords, {_PROMPT_SQL} AS prompt, {_FALLBACK_SQL} AS summary FROM lists
"""

SUMMARY_PROVIDER_STATS_SQL = """
SELECT provider, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'ok' AND trim(coalesce(reply, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AS ok,
       count(*) FILTER (WHERE status IN ('ok', 'empty') AND trim(coalesce(reply, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS blank,
       count(*) FILTER (WHERE status IN ('timeout', 'error', 'rate_limited')) AS failed,
       avg(latency_ms) AS mean_latency_ms
FROM summary_replies GROUP BY provider
"""

SUMMARIZE_WITH_REPLIES_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
req AS (SELECT request_id, min(source) AS source, min(window_start) AS window_start FROM summary_replies GROUP BY request_id),
win AS (SELECT DISTINCT source, window_start FROM req),
c AS (SELECT w.source, w.window_start, k.word, count(*) AS count
      FROM win w JOIN keyword_occurrences k ON k.source = w.source
       AND k.ts >= w.window_start AND k.ts < w.window_start + INTERVAL 1 HOUR
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source, window_start ORDER BY count DESC, word) AS rank FROM c),
l AS (SELECT source, window_start, list(word ORDER BY rank) AS keywords FROM r WHERE rank <= 15 GROUP BY ALL),
used AS (
  SELECT request_id, arg_min(provider, attempt) AS provider,
         arg_min(regexp_replace(reply, '^\\s+|\\s+$', '', 'g'), attempt) AS reply
  FROM summary_replies
  WHERE status = 'ok' AND regexp_replace(coalesce(reply, ''), '^\\s+|\\s+$', '', 'g') <> ''
  GROUP BY request_id
),
lists AS (
  SELECT req.request_id, req.source, req.window_start, coalesce(l.keywords, []::VARCHAR[]) AS keywords,
         used.provider, used.reply, string_split_regex(used.reply, '\\s+') AS words
  FROM req LEFT JOIN l USING (source, window_start) LEFT JOIN used USING (request_id)
)
SELECT request_id, source, window_start, keywords,
       CASE WHEN len(keywords) > 0 AND provider IS NOT NULL THEN provider ELSE 'fallback' END AS origin,
       CASE WHEN len(keywords) > 0 AND provider IS NOT NULL THEN
              CASE WHEN len(words) > 80 THEN array_to_string(list_slice(words, 1, 80), ' ') || '...' ELSE reply END
            ELSE {_FALLBACK_SQL} END AS summary
FROM lists
"""

CHECK_SUMMARY_RULES_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL},
req AS (SELECT request_id, min(source) AS source, min(window_start) AS window_start FROM summary_replies GROUP BY request_id),
c AS (SELECT request_id, word, count(*) AS count
      FROM req JOIN keyword_occurrences k ON k.source = req.source
       AND k.ts >= req.window_start AND k.ts < req.window_start + INTERVAL 1 HOUR
      GROUP BY ALL),
asked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY count DESC, word) AS rank FROM c QUALIFY rank <= 15),
lists AS (SELECT request_id, list(word) AS keywords FROM asked GROUP BY request_id),
checked AS (
  SELECT reply_id, provider, regexp_replace(reply, '^\\s+|\\s+$', '', 'g') AS text, coalesce(keywords, []::VARCHAR[]) AS keywords
  FROM summary_replies LEFT JOIN lists USING (request_id)
  WHERE status = 'ok' AND regexp_replace(coalesce(reply, ''), '^\\s+|\\s+$', '', 'g') <> ''
),
measured AS (
  SELECT *, CAST(len(string_split_regex(text, '\\s+')) AS INTEGER) AS words,
         CAST(len(list_intersect(keywords, string_split_regex(
           regexp_replace(lower(text), '[^a-z \\t\\n\\x0B\\f\\r]', '', 'g'), '[ \\t\\n\\x0B\\f\\r]+'))) AS INTEGER) AS keywords_named
  FROM checked
)
SELECT reply_id, provider, words, keywords_named,
       list_filter([CASE WHEN words > 80 THEN 'length' END,
                    CASE WHEN contains(text, chr(10)) OR contains(text, chr(13)) THEN 'paragraph' END,
                    CASE WHEN keywords_named < 3 AND len(keywords) >= 3 THEN 'topics' END], lambda rule: rule IS NOT NULL) AS broken
FROM measured
"""

DAILY_NEWS_DIGEST_SQL = f"""
WITH {KEYWORD_OCCURRENCES_SQL.replace("FROM headlines h", "FROM stories h")},
seen AS (SELECT CAST(landed_at AS DATE) AS day, title, count(*) AS rows FROM headlines WHERE title IS NOT NULL GROUP BY ALL),
c AS (SELECT day, word, count(*) AS count FROM keyword_occurrences GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, word) AS rank FROM c QUALIFY rank <= 15),
behind AS (
  SELECT day, word, title FROM (SELECT DISTINCT day, word, title FROM keyword_occurrences) JOIN seen USING (day, title)
  QUALIFY row_number() OVER (PARTITION BY day, word ORDER BY rows DESC, title) = 1
),
tops AS (
  SELECT day, list({{'word': word, 'count': count, 'title': title}} ORDER BY rank) AS top, list(word ORDER BY rank) AS keywords
  FROM r JOIN behind USING (day, word) GROUP BY day
),
days AS (SELECT day, count(*) AS stories FROM stories GROUP BY day)
SELECT day, stories, coalesce(top, []) AS top, {_FALLBACK_SQL} AS summary FROM days LEFT JOIN tops USING (day)
""".replace("WITH ", "WITH stories AS (SELECT DISTINCT CAST(landed_at AS DATE) AS day, source, title FROM headlines WHERE title IS NOT NULL),", 1)
