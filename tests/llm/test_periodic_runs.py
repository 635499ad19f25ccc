from __future__ import annotations

import random

import pyarrow as pa
import pytest

from headline_analytics.llm import periodic_runs as periodic


def _runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs (start, period, length), by trying every period at every word."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if length >= max(6, 4 * q) and not any(all(words[i] == words[i + d] for i in range(start, start + length - d)) for d in range(1, q)):
                found.append((start, q, length))
            start = end + 1
    return sorted(found)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, q, length in runs for i in range(start + q, start + length)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def _texts() -> list[str | None]:
    """Made up for the test: short phrases repeated often, among random words of a small vocabulary."""
    make = random.Random(11)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "a b a b a b a", "a b a b a b a b\n", "a\xa0a a\x1ca a\x85a " * 5]
    for size in (2, 3, 50):
        words = "abcdefghijklmnopqrstuvwxyzéßABCDEFGHIJKLMNOPQRSTUVWXY"[:size]
        for _ in range(60):
            parts = []
            for _ in range(make.randint(1, 4)):
                parts += make.choices(words, k=make.randint(0, 12))
                phrase = make.choices(words, k=make.randint(1, 14))
                times = make.uniform(2, 9)
                parts += (phrase * 10)[: int(len(phrase) * times)]
            texts.append(make.choice([" ", "\t", "  \n"]).join(parts))
    return texts


@pytest.mark.parametrize("tile", [1 << 16, 16])
def test_runs_match_all_periods(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic, "TILE_WORDS", tile)
    texts = _texts()
    for (n, pieces), text in zip(periodic._pieces_of(pa.array(texts)), texts):
        words = (text or "").encode().split()
        assert n == len(words)
        if tile > 16:
            assert sorted((s, p, e - s) for p, s, e in pieces.T.tolist()) == _runs(words)


def test_documents_match_all_periods(spark):
    texts = _texts()
    rows = spark.createDataFrame([*enumerate(texts), (None, "x " * 9), (5, texts[5])], "doc_id long, text string").repartition(3)
    found = periodic.periodic_runs(rows).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        words = (texts[row.doc_id] if row.doc_id is not None else "x " * 9) or ""
        words = words.encode().split()
        expected = _runs(words)
        assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (len(words), expected, _collapsed(words, expected))
    assert periodic.periodic_runs(rows.where("false")).count() == 0


def test_long_text_in_tiles(spark, monkeypatch):
    """Runs longer than any tile are stitched from its pieces."""
    make = random.Random(3)
    monkeypatch.setattr(periodic, "TILE_WORDS", 32)
    texts = _texts()[-60:] + [" ".join((make.choices("abcdefgh", k=q) * 400)[:n] + make.choices("abcdefgh", k=90)) for q, n in ((1, 300), (7, 500), (33, 700), (100, 401))]
    pieces = []
    for i, (_, found) in enumerate(periodic._pieces_of(pa.array(texts))):
        pieces += [(i, *piece) for piece in found.T.tolist()]
    stitched = periodic._stitched(spark.createDataFrame(pieces, "row long, period long, start long, end long")).collect()
    found = {(row.row, row.start, row.period, row.length) for row in stitched}
    assert len(found) == len(stitched)
    assert found == {(i, *run) for i, text in enumerate(texts) for run in _runs(text.encode().split())}
