from __future__ import annotations

import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa

from headline_analytics.llm import near_duplicates as near
from headline_analytics.llm import repeated_passages as passages
from headline_analytics.llm.components import connected_components


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    label = {i: i for i, _ in rows}
    sets = [(i, _shingles(text)) for i, text in rows]
    for i, a in sets:
        for j, b in sets:
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_components_match_all_pairs(documents, texts):
    expected = _components(list(enumerate(texts)))
    found = near.near_duplicates(documents).where("doc_id is not null").collect()
    assert len(found) == len(texts) + 1
    assert {row.doc_id: row.component_id for row in found} == expected
    assert all(row.n_shingles == len(_shingles(texts[row.doc_id])) for row in found)


def test_clusters_of_several_blocks(documents, texts, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 500)
    found = near.near_duplicates(documents).where("doc_id is not null").collect()
    assert {row.doc_id: row.component_id for row in found} == _components(list(enumerate(texts)))


def test_one_of_each_group_stays(documents, no_documents, texts):
    kept = near.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    expected = {i for i, component in _components(list(enumerate(texts))).items() if i == component}
    assert sorted(row.doc_id for row in kept.where("doc_id is not null").collect()) == sorted(expected)
    assert near.keep_one_of_each(no_documents).count() == 0


def test_signature_tree_skips_no_link():
    make = np.random.default_rng(3)
    sets = []
    for _ in range(30):
        base = make.integers(0, 1 << 63, make.integers(5, 200), dtype=np.uint64)
        for _ in range(make.integers(1, 5)):
            changed = base.copy()
            some = make.random(len(base)) < 0.08
            changed[some] = make.integers(0, 1 << 63, some.sum(), dtype=np.uint64)
            sets.append(np.unique(changed))
    tree = near.SignatureTree(sets)
    linked = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if linked(a, b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    assert [tree.root(i) for i in range(len(sets))] == root


def test_many_variants_too_different_to_link_are_joined_in_time():
    make = np.random.default_rng(5)
    base, sets = make.integers(0, 1 << 63, 400, dtype=np.uint64), []
    for _ in range(3000):
        changed = base.copy()
        changed[make.choice(400, 70, replace=False)] = make.integers(0, 1 << 63, 70, dtype=np.uint64)
        sets.append(np.unique(changed))
    start = time.thread_time()
    tree = near.SignatureTree([*sets, sets[7][:-1]])
    assert time.thread_time() - start < 15  # 4.5 million pairs; one by one they take over a minute
    assert [tree.root(i) for i in range(3001)] == [*range(3000), 7]


def test_sketches_hold_no_whole_sets():
    texts = [" ".join(f"{i}-{j}" for j in range(500)) for i in range(6000)]
    batch = pa.RecordBatch.from_pydict({"id": range(6000), "text_hash": range(6000), "text": texts})
    tracemalloc.start()
    try:
        (found,) = near._sketches(iter([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8 * sum(found.column("n_shingles").to_pylist())  # the size of all sets


def _cut(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bytes]]:
    seen, cut = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        mark = bytearray(len(data))
        for at in range(len(data) - passages.LENGTH + 1):
            string = data[at : at + passages.LENGTH]
            if string in seen:
                mark[at : at + passages.LENGTH] = b"\1" * passages.LENGTH
            seen.add(string)
        spans = sum(1 for run in bytes(mark).split(b"\0") if run)
        cut[i] = sum(mark), spans, bytes(b for b, gone in zip(data, mark) if not gone)
    return cut


def test_cuts_match_a_scan_of_all_strings(documents, texts):
    expected = _cut(list(enumerate(texts)))
    rows = passages.cut_repeats(documents).where("doc_id is not null").collect()
    assert len(rows) == len(texts) + 1
    found = {row.doc_id: (row.n_removed, row.n_spans, bytes(row.kept)) for row in rows if row.doc_id != 3}
    assert found == {i: cut for i, cut in expected.items() if i != 3}
    # Of the two equal rows, the second repeats the first.
    assert sorted(row.n_removed for row in rows if row.doc_id == 3) == [expected[3][0], len(texts[3].encode())]


def test_hot_grams_and_long_texts_in_pieces(documents, texts, monkeypatch):
    monkeypatch.setattr(passages, "_HOT_SEGMENTS", 2)
    monkeypatch.setattr(passages, "_PIECE", 1000)
    expected = _cut(list(enumerate(texts)))
    rows = passages.cut_repeats(documents).where("doc_id is not null and doc_id <> 3").collect()
    assert {row.doc_id: row.n_removed for row in rows} == {i: cut[0] for i, cut in expected.items() if i != 3}


def test_texts_without_their_repeats(documents, no_documents):
    left = passages.without_repeats(documents)
    assert left.columns == documents.columns
    assert 0 < left.count() < documents.count()
    assert passages.without_repeats(no_documents).count() == 0


def test_each_text_is_cut_once(documents, capsys):
    passages.without_repeats(documents).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(99, 98), (7, 7), (None, 3)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == dict.fromkeys(range(51), 0) | {98: 98, 99: 98}
