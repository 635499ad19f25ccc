"""Rankings and top-k cuts.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition (``TakeOrderedAndProject``);
only then is a dense rank attached.  A per-group top-k uses ``row_number`` over
a group window with a ``<= k`` filter, which Spark turns into a group limit
applied before the shuffle as well as after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_order(count: str = "count", key: str = "word") -> list[Column]:
    """Most frequent first, ties by key ascending (code point order), nulls last."""
    return [F.col(count).desc(), F.col(key).asc_nulls_last()]


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows by ``order`` (per group), with a 1-based gapless rank."""
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so a window over all of them is cheap.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def rank_all(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Number every row 1, 2, 3... by ``order`` (a total order over the result).

    For small, already aggregated results such as per-source or per-hour counts.
    """
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_keywords(
    counts: DataFrame,
    k: int = 15,
    by: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` most frequent words (per group).  -> *by, rank, word, count."""
    ranked = top_k(counts, k, count_order(), by=by)
    return ranked.select(*by, "rank", "word", "count")


def ranked_keywords(counts: DataFrame, k: int = 15, by: Sequence[str] = ()) -> DataFrame:
    """The top words as one list per group, most frequent first.  -> *by, keywords.

    With no groups the result is always one row; an empty vocabulary gives an
    empty list.  At most ``k`` entries per group are collected.
    """
    top = top_keywords(counts, k, by)
    ordered = F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "word"))),
        lambda s: s["word"],
    )
    if by:
        return top.groupBy(*by).agg(ordered.alias("keywords"))
    return top.agg(F.coalesce(ordered, F.array().cast("array<string>")).alias("keywords"))
