"""Which rows the live hourly counts drop as late, computed from landed headlines.

The live counts take one landing hour per micro-batch.  With M(b) the latest event time
up to batch b, a row of batch b is late when its event-time hour ended at or before
M(b - 2) minus the delay.  So the newest time of each landing hour is all that has to be
known beforehand: rows are first reduced to one for each pair of hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELAY = "INTERVAL 2 HOURS"


def landed_windows(headlines: DataFrame) -> DataFrame:
    """(batch_hour, window_end, rows, newest, late) per landing hour and event-time hour.

    ``newest`` is the latest event time of the rows.  ``window_end`` is null for rows
    without a time, which are never late.
    """
    window_end = F.timestamp_seconds((F.floor(F.unix_seconds("ts") / 3600) + 1) * 3600)
    pairs = headlines.groupBy(F.date_trunc("hour", "landed_at").alias("batch_hour"), window_end.alias("window_end")).agg(
        F.count("*").alias("rows"), F.max("ts").alias("newest")
    )
    two_before = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, -2)  # one row for each landing hour
    hours = pairs.groupBy("batch_hour").agg(F.max("newest").alias("newest"))
    bounds = hours.select("batch_hour", (F.max("newest").over(two_before) - F.expr(DELAY)).alias("bound"))
    late = F.coalesce(F.col("window_end") <= F.col("bound"), F.lit(False))
    return pairs.join(bounds, "batch_hour").select("batch_hour", "window_end", "rows", pairs["newest"], late.alias("late"))


def dropped_rows(headlines: DataFrame) -> DataFrame:
    """(batch_hour, rows, dropped) per landing hour."""
    late = F.when(F.col("late"), F.col("rows")).otherwise(F.lit(0))
    return landed_windows(headlines).groupBy("batch_hour").agg(F.sum("rows").alias("rows"), F.sum(late).alias("dropped"))


def recounted_windows(headlines: DataFrame) -> DataFrame:
    """Every event-time hour with all its rows beside what the live counts emitted.

    A window is closed when it ended two hours or more before the latest event time;
    an open one has a live count of 0, as it was not emitted yet.
    -> window_start, window_end, count, live_count, closed.
    """
    in_time = F.when(F.col("late"), F.lit(0)).otherwise(F.col("rows"))
    hours = landed_windows(headlines).where("window_end IS NOT NULL").groupBy("window_end").agg(
        F.sum("rows").alias("count"), F.sum(in_time).alias("in_time"), F.max("newest").alias("newest")
    )
    latest = F.max("newest").over(Window.partitionBy())  # one row for each event-time hour
    marked = hours.withColumn("closed", F.col("window_end") <= latest - F.expr(DELAY))
    return marked.select(
        (F.col("window_end") - F.expr("INTERVAL 1 HOUR")).alias("window_start"),
        "window_end",
        "count",
        F.when(F.col("closed"), F.col("in_time")).otherwise(F.lit(0).cast("bigint")).alias("live_count"),
        "closed",
    )
