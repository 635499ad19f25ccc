"""Batches of similar lengths with little padding.

Sequences of one batch are padded to a common width.  The widths come from the
histogram of all lengths: dynamic programming finds the ``n_buckets`` widths with the
least padding in total.  Each bucket is then cut into batches of at most
``batch_tokens`` tokens, padding included.

Texts longer than ``max_tokens`` are cut into several sequences, so every token is
packed once.  Null, zero and negative lengths hold nothing to pack: their rows
stay, with null places.  Ties and repeated rows get places of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_analytics.llm.intermediate import written

MAX_TOKENS = 4096
N_BUCKETS = 16
BATCH_TOKENS = 65_536
_SHARD_ROWS = 100_000


def best_widths(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """The at most ``n_buckets`` widths that minimise padding over the histogram."""
    lengths = np.array(sorted(histogram), np.float64)
    counts = np.array([histogram[int(length)] for length in lengths], np.float64)
    n = len(lengths)
    upto = np.append(0, np.cumsum(counts))
    if not n:
        return []
    # Padded tokens if the sequences i .. j-1 share the width lengths[j-1]; the sum of lengths is constant.
    cost = np.append(0, np.full(n, np.inf))
    choices = []
    for _ in range(min(n_buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            total = cost[:j] + lengths[j - 1] * (upto[j] - upto[:j])
            choice[j] = np.argmin(total)
            new[j] = total[choice[j]]
        cost = new
        choices.append(choice)
    widths, j = [], n
    for choice in reversed(choices):
        widths.append(int(lengths[j - 1]))
        j = choice[j]
    return widths[::-1]


def pack(documents: DataFrame, length: Column, id_column: str = "doc_id", max_tokens: int = MAX_TOKENS, n_buckets: int = N_BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Per sequence: id, first token, n_tokens, width of its bucket, batch and slot.

    ``batch`` numbers the batches of a bucket from 0, ``slot`` the rows of a batch.
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold at least one sequence of the largest length")
    sized = documents.select(F.col(id_column).alias("id"), length.cast("long").alias("length"))
    starts = F.when(F.col("length") > 0, F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(max_tokens).cast("long")))
    parts = sized.select("id", "length", F.explode_outer(starts).alias("start"))
    n_tokens = F.when(F.col("start").isNotNull(), F.least(F.col("length") - F.col("start"), F.lit(max_tokens)))
    sequences = written(parts.select("id", "start", n_tokens.alias("n_tokens")), "sequences")
    histogram = sequences.where("start is not null").groupBy("n_tokens").count().collect()  # at most max_tokens rows
    widths = best_widths({row["n_tokens"]: row["count"] for row in histogram}, n_buckets)
    shards = sum(row["count"] for row in histogram) // _SHARD_ROWS + 1
    width = F.coalesce(*(F.when(F.col("n_tokens") <= w, F.lit(w)) for w in widths), F.lit(None).cast("int"))
    placed = sequences.withColumn("width", F.when(F.col("start").isNotNull(), width)).withColumn(
        "shard", F.pmod(F.xxhash64("id", "start"), F.lit(shards))
    )
    # Places run through all shards of a bucket, so only a bucket's last batch isn't full.
    sizes = placed.groupBy("width", "shard").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("width").orderBy("shard")) - F.col("n")
    offsets = sizes.select(F.col("width").alias("w"), F.col("shard").alias("s"), before.alias("before"))
    order = Window.partitionBy("width", "shard").orderBy("id", "start", "n_tokens")
    numbered = placed.withColumn("own", F.row_number().over(order) - 1).join(
        offsets, F.col("width").eqNullSafe(F.col("w")) & (F.col("shard") == F.col("s"))
    )
    rows_per_batch = F.floor(F.lit(batch_tokens) / F.col("width"))
    place = F.when(F.col("width").isNotNull(), F.col("before") + F.col("own"))
    return numbered.select(
        F.col("id").alias(id_column),
        "start",
        "n_tokens",
        "width",
        F.floor(place / rows_per_batch).alias("batch"),
        (place % rows_per_batch).alias("slot"),
    )
