"""The dashboard's document rebuilt from feeds, and labels from a kept topic model."""

from __future__ import annotations

import os

from headline_analytics.plans import topic_jobs


def test_kept_model_gives_the_same_labels(spark, data_root, scratch):
    folder, model = os.path.join(data_root, "odd"), f"{scratch}/model"
    topic_jobs.fit_topic_model(spark, folder, model)
    first, again = (sorted(topic_jobs.label_landed_headlines(spark, folder, model).collect(), key=str) for _ in range(2))
    assert first and first == again
    assert {r.cluster for r in first} <= {0, 1, 2}
    assert all(r.title is not None for r in first)
