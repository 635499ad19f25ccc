from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from headline_analytics.llm import dataset_manifest as manifests

FIELDS = ("doc_id", "text", "n_chars")


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _record(row) -> str:
    return _hash(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def _climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and per leaf the siblings on its way there."""
    members, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def _expected(rows) -> list[tuple]:
    trees = {}
    for row in rows:
        trees.setdefault(row.lang, []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    found, subroots = [], []
    for name in names:
        own = sorted(trees[name], key=lambda r: (r.doc_id is not None, r.doc_id or 0, _record(r)))
        leaves = [_record(r) for r in own]
        subroot, proofs = _climb(leaves)
        subroots.append(subroot)
        found.append((own, leaves, proofs))
    root, upper = _climb(subroots)
    return [
        (row.doc_id, leaf, subroot, root, _hash(*proof, *above))
        for subroot, above, tree in zip(subroots, upper, found)
        for row, leaf, proof in zip(*tree)
    ]


@pytest.fixture(scope="module")
def dataset(spark):
    rows = [(i * 7 % 1009, f"text é {i}", "en" if i % 3 else "de", i) for i in range(700)]
    rows += [(5000 + i, None, "fr", None) for i in range(9)] + [(1, "alone", None, 1), (2, "Ä", "é", 3), (None, "no id", "fr", 0), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").withColumn("leaf", F.lit("other")).repartition(5)


def test_manifest_matches_plain_trees(dataset):
    leaf = manifests.record_digest(*map(F.col, FIELDS))
    found = manifests.manifest(dataset, leaf, F.col("lang"), copy=leaf)
    rows = found.select("doc_id", "leaf", "subroot", "root", manifests.proof_digest(F.col("path")), manifests.folded(F.col("copy"), F.col("path"))).collect()
    assert all(row[5] == row.root for row in rows)
    assert sorted((tuple(row[:5]) for row in rows), key=str) == sorted(_expected(dataset.collect()), key=str)


def test_changed_record_leads_elsewhere(dataset):
    leaf = manifests.record_digest(*map(F.col, FIELDS))
    changed = manifests.record_digest(F.col("doc_id"), F.lower("text"), F.lit(None))
    found = manifests.manifest(dataset, leaf, F.lit(1), copy=changed)
    assert found.where(manifests.folded(F.col("copy"), F.col("path")) == F.col("root")).count() == 9


def test_one_row_and_none(dataset):
    leaf = manifests.record_digest(F.col("doc_id"))
    one = manifests.manifest(dataset.where("text = 'alone'"), leaf, F.col("lang")).first()
    assert one.leaf == one.subroot == one.root == _hash("1:1") and one.path == []
    assert manifests.manifest(dataset.where("false"), leaf, F.col("lang")).count() == 0
