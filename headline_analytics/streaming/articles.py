"""A durable article table upserted by every micro-batch of sightings.

Each batch writes the summary of its own articles (first and last landing,
sightings, latest title and ts); reading merges the summaries of all batches in one
hash aggregate keyed by article.  So the cost of an upsert follows the batch, not the
table, and a replayed batch leaves the table unchanged (see ``batches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.articles import article_summary, merge_article_summaries
from .batches import BatchTable, start_batches

ARTICLE_DDL = (
    "source string, url string, first_seen timestamp, last_seen timestamp, "
    "sightings bigint, title string, ts timestamp"
)


class ArticleTable:
    def __init__(self, spark: SparkSession, path: str, fold_every: int = 200):
        self._none = spark.createDataFrame([], ARTICLE_DDL)
        self._batches = BatchTable(spark, path, ARTICLE_DDL, self._merged, fold_every)

    def _merged(self, summaries: DataFrame) -> DataFrame:
        return merge_article_summaries(self._none, summaries)

    def read(self) -> DataFrame:
        """The article table after the last finished batch."""
        return self._merged(self._batches.snapshot())

    def upsert(self, sightings: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of sightings."""
        self._batches.add(article_summary(sightings), batch_id)


def start_article_upserts(
    stream: DataFrame, table: ArticleTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert every micro-batch of the sighting stream into ``table``."""
    return start_batches(stream, table.upsert, checkpoint, "article_upserts", trigger)
