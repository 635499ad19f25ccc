"""Label arriving headlines with a topic from a model fitted on the headline table.

The fitted pipeline (tokenizer, stop words, hashing, IDF weights, k-means
centres) is a chain of stateless transformers, so it applies to every
micro-batch as it is: the model is fitted once and reused, and each row is
assigned its nearest centre.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators.topics import assign_topics
from .publish import append_files


def start_topic_assignment(
    stream: DataFrame, model: PipelineModel, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append source, title, url, ts and cluster of every titled arriving row to ``path``."""
    labelled = assign_topics(model, stream.select("source", "title", "url", "ts"))
    return append_files(labelled, path, checkpoint, trigger, name="topic_assignment")
