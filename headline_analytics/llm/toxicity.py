"""Toxicity scores from FTRL-proximal logistic regression on hashed n-grams.

Features are the presence of words, word pairs and pairs with one word between,
hashed into ``2**BITS`` places.  Learning rates adapt per coordinate and the L1
penalty leaves few weights that aren't zero, so the model is a small pair of
arrays of bounded size that every worker receives.

The model is fitted on at most ``max_rows`` labelled texts of each label; scoring
reads whole texts.  Words are runs of letters and digits, in lower case for A-Z.
Null and empty texts, and texts of unknown words, get the score of the intercept.
A label table without rows gives a model that scores 0.5.  Only the text is input
of a score; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_analytics.llm.text_hashes import TextBlock, mix, text_blocks, word_hashes

BITS = 20
MAX_ROWS = 5_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 2.0, 1.0, 3.0, 0.1
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(text, place) of each word, neighbouring pair and pair with a gap."""
    words, at = word_hashes(block, fold_case=True, word_byte=_LETTERS)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    texts, places = [text], [words]
    for gap, weight in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = text[gap:] == text[:-gap]
        texts.append(text[gap:][same])
        places.append(mix(words[:-gap] * np.uint64(weight) + words[gap:])[same])
    return np.concatenate(texts), (np.concatenate(places) >> np.uint64(64 - BITS)).astype(np.int32)


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for block in text_blocks(batch.column("text")):
            text, place = _features(block)
            order = np.argsort(text, kind="stable")
            found += [np.unique(p) for p in np.split(place[order], np.searchsorted(text[order], np.arange(1, len(block.bounds) - 1)))]
        offsets = np.cumsum([0, *map(len, found)])
        values = np.concatenate(found) if found else np.empty(0, np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "places"])


@dataclass(frozen=True)
class Model:
    places: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        dense = np.zeros(1 << BITS, np.float32)
        dense[self.places] = self.weights
        sums = [np.empty(0)]
        for block in text_blocks(texts):
            text, place = _features(block)
            used = dense[place] != 0
            seen = np.unique((text[used].astype(np.int64) << BITS) | place[used])  # presence, not counts
            sums.append(np.bincount(seen >> BITS, dense[seen & ((1 << BITS) - 1)], len(block.bounds) - 1))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + self.intercept, -30, 30)))


def fit_ftrl(rows: list[tuple[int, np.ndarray]], epochs: int = EPOCHS) -> Model:
    """Fit on (label, distinct places) rows, in the order given."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)  # the last place is the intercept

    def weights(at: np.ndarray | slice) -> np.ndarray:
        strong = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -strong / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(epochs):
        for label, places in rows:
            at = np.append(places, 1 << BITS)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += error - (np.sqrt(n[at] + error**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += error**2
    w = weights(slice(None))
    places = np.flatnonzero(w[:-1])
    return Model(places.astype(np.int32), w[places].astype(np.float32), float(w[-1]))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Model:
    """Fit on the texts that ``labels`` marks, at most ``max_rows`` for each label.

    Rows with a null id, text or label aren't used.
    """
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna().distinct()
    some = [marked.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(max_rows) for label in (0, 1)]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    chosen = texts.join(F.broadcast(some[0].union(some[1])), "id").select("id", "label", "text")  # bounded by max_rows
    found = chosen.select("label", "text").mapInArrow(_labelled_features, "label int, places array<int>").toArrow()
    rows = [(label, places.values.to_numpy()) for label, places in zip(found.column("label").to_pylist(), found.column("places"))]
    order = np.random.default_rng(1).permutation(len(rows))
    return fit_ftrl([rows[i] for i in order])


def toxicity_score(spark_context, model: Model) -> Column:
    """A column function that scores a text column between 0 and 1."""
    shared = spark_context.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return score
