"""The live counts service: three queries from one stream definition.

``by_source`` and ``top_words`` are running counts to which every micro-batch adds
its own; ``by_window`` is the watermarked hourly count, appended as windows close.
All three are views of those names that are current after every batch.  Each query
keeps its own checkpoint under one root, so a restart resumes all three without
recounting.  If any query fails, the service stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import SNAPSHOT_FORMAT
from ..operators.keywords import explode_keywords
from . import counts, publish


class CountsService:
    """Runs the three live counts and exposes their results."""

    def __init__(self, stream: DataFrame, root: str, trigger: dict | None = None):
        self.spark: SparkSession = stream.sparkSession
        root = root.rstrip("/")
        places = {name: (name, f"{root}/{name}/data", f"{root}/{name}/checkpoint", trigger) for name in ("by_source", "by_window", "top_words")}
        self.queries: dict[str, StreamingQuery] = {}
        try:
            self.queries["by_source"] = publish.publish_counts(stream.select("source"), "source", *places["by_source"])
            self.queries["by_window"] = publish.publish_closed(counts.stream_window_counts(stream), counts.WINDOW_DDL, *places["by_window"])
            self.queries["top_words"] = publish.publish_counts(explode_keywords(stream), "word", *places["top_words"])
        except Exception:
            self.stop()
            raise

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()

    def await_completion(self) -> None:
        """Wait until every query has ended; if one fails, stop the rest and raise."""
        pending = dict(self.queries)
        while pending:
            for name, q in list(pending.items()):
                if q.awaitTermination(0.5) or not q.isActive:
                    del pending[name]
                    error = q.exception()
                    if error is not None:
                        self.stop()
                        raise RuntimeError(f"live count {name} failed: {error}")

    def results(self) -> DataFrame:
        """The three results in one table: result, label, count."""
        src = self.spark.table("by_source").select(F.lit("by_source").alias("result"), F.col("source").alias("label"), "count")
        win = self.spark.table("by_window").select(
            F.lit("by_window").alias("result"),
            F.date_format("window_start", SNAPSHOT_FORMAT).alias("label"),
            "count",
        )
        words = self.spark.table("top_words").select(F.lit("top_words").alias("result"), F.col("word").alias("label"), "count")
        return src.unionByName(win).unionByName(words)


def start_counts_service(stream: DataFrame, root: str, trigger: dict | None = None) -> CountsService:
    return CountsService(stream, root, trigger)
