"""Keyword occurrence counts.

Titles are exploded into keywords and filtered before any shuffle; the count is
a partial + final hash aggregate, which absorbs hot words map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import DEFAULT_STOP_WORDS, MIN_KEYWORD_LENGTH, is_keyword, keywords, tokenize


def explode_keywords(
    df: DataFrame,
    text: str = "title",
    keep: Sequence[str] = (),
    stop_words: tuple[str, ...] = DEFAULT_STOP_WORDS,
    min_length: int = MIN_KEYWORD_LENGTH,
    position: bool = False,
) -> DataFrame:
    """One row per keyword occurrence: *keep, [pos,] word.  A null title gives none."""
    if position:
        exploded = df.select(*keep, F.posexplode(tokenize(text)).alias("pos", "word"))
    else:
        exploded = df.select(*keep, F.explode(tokenize(text)).alias("word"))
    return exploded.filter(is_keyword("word", stop_words, min_length))


def keyword_counts(df: DataFrame, text: str = "title", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every keyword, optionally per group.  -> *by, word, count."""
    return explode_keywords(df, text, keep=by).groupBy(*by, "word").count()


def source_similarity(counts: DataFrame) -> DataFrame:
    """Cosine of the keyword counts (source, word, count) of each pair of sources that share a word.

    The null source is left out.  -> source_a, source_b, shared, similarity.
    """
    counted = counts.where("source IS NOT NULL").select("source", "word", F.col("count").cast("double").alias("n"))
    lengths = counted.groupBy("source").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("length"))
    a = counted.toDF("source_a", "word", "n_a")
    b = counted.toDF("source_b", "word", "n_b")
    pairs = a.join(b, "word").where("source_a < source_b").groupBy("source_a", "source_b")
    shared = pairs.agg(F.count("*").alias("shared"), F.sum(F.col("n_a") * F.col("n_b")).alias("product"))
    measured = shared.join(lengths.toDF("source_a", "length_a"), "source_a").join(lengths.toDF("source_b", "length_b"), "source_b")
    cosine = F.col("product") / (F.col("length_a") * F.col("length_b"))
    return measured.select("source_a", "source_b", "shared", F.least(cosine, F.lit(1.0)).alias("similarity"))


def term_document_frequency(df: DataFrame, text: str = "title") -> DataFrame:
    """Per keyword: docs (rows containing it) and count (all occurrences).

    The keywords of a row are sorted, so the first of equal ones stands for the
    row: one partial + final aggregate yields both figures without a distinct
    aggregate or a per-row shuffle key.
    """
    kw = df.select(F.sort_array(keywords(text)).alias("_kw"))
    marked = F.transform(
        "_kw", lambda word, i: F.struct(word.alias("word"), (~F.get("_kw", i - 1).eqNullSafe(word)).alias("first"))
    )
    return kw.select(F.inline(marked)).groupBy("word").agg(
        F.count_if("first").alias("docs"),
        F.count("*").alias("count"),
    )


def keyword_companions(df: DataFrame, chosen: Sequence[str], text: str = "title") -> DataFrame:
    """Rows that hold both a chosen word and another keyword.  -> keyword, companion, headlines.

    ``chosen`` is a short list.  A row counts once per pair and emits its keywords
    once per chosen word in it; pairs are summed in each task before the shuffle.
    """
    words = F.array(*map(F.lit, chosen)).cast("array<string>")
    kw = df.select(F.array_distinct(keywords(text)).alias("_kw"))
    pairs = kw.select("_kw", F.explode(F.array_intersect("_kw", words)).alias("keyword")).select(
        "keyword", F.explode("_kw").alias("companion")
    )
    return pairs.filter(F.col("keyword") != F.col("companion")).groupBy("keyword", "companion").agg(
        F.count("*").alias("headlines")
    )


def keyword_source_spread(df: DataFrame, text: str = "title", source: str = "source") -> DataFrame:
    """Per keyword: sources (distinct non-null sources using it) and count (all occurrences).

    Counts per (word, source) first, so the distinct count runs over the small
    pre-aggregated table.
    """
    per_source = keyword_counts(df, text, by=[source])
    return per_source.groupBy("word").agg(
        F.count(source).alias("sources"),
        F.sum("count").alias("count"),
    )
