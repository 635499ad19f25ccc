"""SQL fragments shared by the check queries of the jobs (DuckDB dialect)."""

from __future__ import annotations

from ..functions.text import DEFAULT_STOP_WORDS

STOP_WORD_LIST_SQL = ", ".join(f"'{w}'" for w in DEFAULT_STOP_WORDS)

# Keyword occurrences of every headline row, keeping the row's other columns.
KEYWORD_OCCURRENCES_SQL = f"""
keyword_occurrences AS (
  SELECT * FROM (
    SELECT h.*, unnest(string_split_regex(
             regexp_replace(lower(h.title), '[^a-z \\t\\n\\x0B\\f\\r]', '', 'g'),
             '[ \\t\\n\\x0B\\f\\r]+')) AS word
    FROM headlines h
  ) t
  WHERE length(word) >= 3 AND word NOT IN ({STOP_WORD_LIST_SQL})
)"""

#: Tables for the live hourly counts: ``b`` numbers landing hours, ``late_wm`` is the bound of late rows,
#: ``kept`` holds the rows in time and ``closing`` the end of the last closed hour.
LIVE_WINDOWS_SQL = """
batched AS (
  SELECT *, dense_rank() OVER (ORDER BY date_trunc('hour', landed_at)) - 1 AS b FROM headlines
),
marks AS (SELECT b, max(ts) AS hi FROM batched GROUP BY b),
late AS (
  SELECT b, date_trunc('hour', min(landed_at)) AS batch_hour,
         max(max(hi)) OVER (ORDER BY b RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 2 HOUR AS late_wm
  FROM marks JOIN (SELECT b, min(landed_at) AS landed_at FROM batched GROUP BY b) USING (b) GROUP BY b
),
kept AS (
  SELECT batched.*, date_trunc('hour', ts) AS window_start
  FROM batched JOIN late USING (b)
  WHERE ts IS NOT NULL AND (late_wm IS NULL OR date_trunc('hour', ts) + INTERVAL 1 HOUR > late_wm)
),
closing AS (SELECT max(ts) - INTERVAL 2 HOUR AS wm FROM headlines)"""
