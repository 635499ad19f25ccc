"""How far publish times lag or lead landing times, per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quantiles import lower_median

STALE_AFTER_SECONDS = 86400


def event_time_lateness(df: DataFrame, stale_after: int = STALE_AFTER_SECONDS) -> DataFrame:
    """Per source: rows, stale (lag over a day), ahead (negative lag), max and lower-median lag.

    lag = landed_at - ts in whole seconds; rows with null ts or source are ignored.
    """
    lags = df.filter(F.col("ts").isNotNull() & F.col("source").isNotNull()).select(
        "source",
        (F.unix_seconds("landed_at") - F.unix_seconds("ts")).alias("lag"),
    )
    stats = lags.groupBy("source").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("lag") > stale_after, 1)).alias("stale"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("ahead"),
        F.max("lag").alias("max_lag_seconds"),
    )
    median = lower_median(lags, ["source"], "lag", alias="median_lag_seconds")
    return stats.join(median, "source").select(
        "source", "rows", "stale", "ahead", "max_lag_seconds", "median_lag_seconds"
    )
