"""Bounded-memory estimates of keyword statistics.

* Vocabulary size: HyperLogLog++ (``approx_count_distinct``) at a chosen
  relative standard error; each partition keeps one small register array.
* Per-word counts: a count-min sketch of ``depth`` rows by ``width`` cells,
  built as one aggregate over (row, cell) pairs.  Its size is fixed by the error
  bounds, not by the data, so it can be broadcast to look words up.  Every
  estimate is at least the true count, and at most the true count plus
  ``epsilon * T`` with probability ``1 - delta`` (T: total occurrences).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vocabulary_size(words: DataFrame, word: str = "word", rsd: float = 0.02) -> DataFrame:
    """One row: ``vocabulary``, the estimated number of distinct words."""
    return words.agg(F.approx_count_distinct(word, rsd).cast("bigint").alias("vocabulary"))


def count_min_dimensions(epsilon: float, delta: float) -> tuple[int, int]:
    """(depth, width) of a count-min sketch for the given error bounds."""
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / epsilon)


def _cells(df: DataFrame, word: str, depth: int, width: int) -> DataFrame:
    """Each word occurrence mapped to one cell in each of ``depth`` hash rows."""
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")
    return df.select(word, rows).select(
        word,
        "_row",
        F.pmod(F.xxhash64(F.col("_row"), F.col(word)), F.lit(width)).alias("_cell"),
    )


def count_min_sketch(
    words: DataFrame, word: str = "word", epsilon: float = 0.001, delta: float = 0.01
) -> DataFrame:
    """The sketch as a table: _row, _cell, _n.  At most depth x width rows."""
    depth, width = count_min_dimensions(epsilon, delta)
    return _cells(words, word, depth, width).groupBy("_row", "_cell").agg(F.count("*").alias("_n"))


def approx_word_counts(
    words: DataFrame, word: str = "word", epsilon: float = 0.001, delta: float = 0.01
) -> DataFrame:
    """Every distinct word with its count-min estimate.  -> word, estimate.

    The vocabulary itself is exact (a distinct over the words); only the counts
    come from the sketch.  The sketch holds at most depth x width rows
    (about 13,600 for the defaults), a size fixed by the bounds, so it is
    broadcast to the vocabulary.
    """
    depth, width = count_min_dimensions(epsilon, delta)
    sketch = count_min_sketch(words, word, epsilon, delta)
    vocab = words.select(F.col(word).alias("word")).distinct()
    probes = _cells(vocab, "word", depth, width)
    joined = probes.join(F.broadcast(sketch), ["_row", "_cell"], "left")
    return joined.groupBy("word").agg(F.min(F.coalesce("_n", F.lit(0))).cast("bigint").alias("estimate"))
