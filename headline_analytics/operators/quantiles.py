"""Exact lower median per group without gathering a group in one place.

``percentile``-style aggregates keep every distinct value of a group in one
buffer, which fails for a group holding a third of a very large table.  This
operator finds the exact element at position ``ceil(n / 2)`` in two passes of
bounded size:

1. Count values per (group, coarse bucket), where the bucket is the value with
   its low ``bits`` bits dropped.  A running sum over the buckets of each group
   locates the bucket holding the target position.
2. Count exact values only inside that one bucket (at most ``2**bits`` distinct
   values per group) and take the running sum again.

Both passes are partial + final hash aggregates, and each window sorts at most
the number of buckets, or of distinct values within one bucket, of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    alias: str = "median",
    bits: int = 16,
) -> DataFrame:
    """Per group of ``by``: the element at position ceil(n/2) of the non-null ``value``s.

    -> *by, alias.  ``value`` must be integral.
    """
    vals = df.select(*by, F.col(value).cast("bigint").alias("_v")).filter(F.col("_v").isNotNull())
    vals = vals.withColumn("_b", F.shiftright("_v", bits))

    group = Window.partitionBy(*by)
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        vals.groupBy(*by, "_b")
        .agg(F.count("*").alias("_n"))
        .withColumn("_cum", F.sum("_n").over(running))
        .withColumn("_target", F.ceil(F.sum("_n").over(group) / F.lit(2)))
        .filter((F.col("_cum") >= F.col("_target")) & (F.col("_cum") - F.col("_n") < F.col("_target")))
        .select(
            *[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)],
            F.col("_b").alias("_gb"),
            (F.col("_target") - (F.col("_cum") - F.col("_n"))).alias("_k"),
        )
    )

    cond = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(by)] + [F.col("_b") == F.col("_gb")]
    inside = vals.join(buckets, cond, "inner").select(*by, "_v", "_k")
    running_v = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact = (
        inside.groupBy(*by, "_v", "_k")
        .agg(F.count("*").alias("_n"))
        .withColumn("_cum", F.sum("_n").over(running_v))
        .filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k")))
    )
    return exact.select(*by, F.col("_v").alias(alias))
