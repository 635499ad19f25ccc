"""Similarity join of texts on word shingles with signature trees.

Two texts link when the Jaccard similarity of their sets of five-word shingles
reaches a threshold; linked texts form components.

1. One pass reduces each text to the size of its set, a fingerprint of the set
   and its ``SKETCH`` smallest shingle hashes.  Texts with equal sets form one
   class from here on, so copies cost nothing further.
2. Two sets that link share at least ``_shared(SKETCH)`` sketch entries, but for
   a chance below 1e-9, as the smallest hashes are a random sample of the union
   (sets smaller than the sketch are compared exactly).  By the prefix rule
   they then share one of each set's *rarest* entries.  Only those become join
   keys: a passage that very many texts quote is no key of a text that has
   enough words of its own.  Texts connected by keys form clusters.
3. Each cluster, in blocks of bounded size, is joined exactly by a signature
   tree.  Nodes hold the OR of their members' token bitmaps and the range of
   their sizes.  The traversal visits pairs of nodes and leaves out those whose
   largest possible overlap is too small or whose members are connected already.
   Two leaves, of up to ``LEAF`` sets each, are compared as a whole: the product
   of their token matrices holds the overlaps of all pairs.  So variants of one
   text that are too different to link stay cheap, though no pair can be left out.
4. Blocks of one large cluster are compared through one text of each component
   first; only components still apart then meet the other blocks.

Null, empty and blank texts have an empty set and link with nothing.  Texts with
fewer than five words have one shingle, the whole sequence.  Repeated rows are
members of the same class.  A null id never names a component unless all ids of
the component are null.  Other columns of the input are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_analytics.llm.components import connected_components
from headline_analytics.llm.intermediate import written
from headline_analytics.llm.text_hashes import mix, text_blocks, word_hashes

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
SKETCH = 48
BLOCK_SHINGLES = 4_000_000
BROADCAST_MEMBERS = 200_000
LEAF = 256
LEAF_SHINGLES = 200_000
FANOUT = 8
COLUMNS = 4_096
_WORD_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in text_blocks(texts):
        words, at = word_hashes(block, fold_case=True)
        n = max(len(words) - SHINGLE_WORDS + 1, 0)
        sums = np.zeros(n, np.uint64)
        for j, weight in enumerate(_WORD_WEIGHTS):
            sums += words[j : j + n] * weight
        sums = mix(sums)
        for first, last in zip(at[:-1].tolist(), at[1:].tolist()):
            if last - first >= SHINGLE_WORDS:
                yield np.unique(sums[first : last - SHINGLE_WORDS + 1])
            else:
                own = words[first:last]
                yield mix(np.sum(own * _WORD_WEIGHTS[: len(own)], dtype=np.uint64, keepdims=True)) if len(own) else own


@cache
def _shared(n: int) -> int:
    """Sketch entries that a set with ``n`` of them shares with any set it links to."""
    p = THRESHOLD_PERCENT / 100
    if n <= p * SKETCH:  # the partner's set fits its sketch, too
        return -(-n * THRESHOLD_PERCENT // 100)
    tail, c = 0.0, 0
    while (tail := tail + comb(SKETCH, c) * p**c * (1 - p) ** (SKETCH - c)) < 1e-9:
        c += 1
    return c


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, sketches, keys = [], [], [], []
        for tokens in shingle_sets(batch.column("text")):
            sizes.append(len(tokens))
            prints.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
            sketch = tokens[:SKETCH].copy()  # a view would keep the whole set until the batch ends
            sketches.append(sketch.view(np.int64))
            keys.append(len(sketch) - _shared(len(sketch)) + 1 if len(sketch) else 0)
        offsets = np.cumsum([0, *map(len, sketches)])
        values = np.concatenate(sketches) if sketches else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("text_hash"),
                pa.array(sizes, pa.int64()),
                pa.array(prints, pa.binary()),
                pa.array(keys, pa.int32()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
            ],
            ["id", "text_hash", "n_shingles", "set_print", "n_keys", "sketch"],
        )


class SignatureTree:
    """Joins a bounded group of sets; ``root`` gives each set's component."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        self.component = np.arange(len(sets))
        order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
        _, numbers, n_sets = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
        ends = np.cumsum(self.sizes[order])
        width = 1 << max(6, int(self.sizes.max()).bit_length() + 1)
        level, first = [], 0
        while first < len(order):
            start = ends[first] - self.sizes[order[first]]
            last = max(first + 1, min(first + LEAF, int(np.searchsorted(ends, start + LEAF_SHINGLES, "right"))))
            members, own = np.array(order[first:last]), numbers[start : ends[last - 1]]
            rows = np.repeat(np.arange(len(members)), self.sizes[members])
            shared = n_sets[own] > 1  # other tokens are in no intersection
            level.append(_Node.leaf(members, [sets[i] for i in members], width, rows[shared], own[shared]))
            first = last
        while len(level) > 1:
            level = [_Node.over(level[at : at + FANOUT]) for at in range(0, len(level), FANOUT)]
        self._within(level[0])

    def root(self, i: int) -> int:
        return int(self.component[i])

    def _joined(self, a: _Node, b: _Node) -> bool:
        """Whether all members of both nodes are in one component."""
        one = self.component[a.members[0]]
        return bool((self.component[b.members] == one).all() and (self.component[a.members] == one).all())

    def _within(self, node: _Node) -> None:
        if not node.children:
            self._compare(node, node)
        for k, a in enumerate(node.children):
            self._within(a)
            for b in node.children[:k]:
                self._between(a, b)

    def _between(self, a: _Node, b: _Node) -> None:
        if not a.may_link(b) or self._joined(a, b):
            return
        if a.children and (len(a.members) >= len(b.members) or not b.children):
            for child in a.children:
                self._between(child, b)
        elif b.children:
            for child in b.children:
                self._between(a, child)
        else:
            self._compare(a, b)

    def _compare(self, a: _Node, b: _Node) -> None:
        """Join the components of all linked pairs of two leaves."""
        both = a.tokens if a is b else np.intersect1d(a.tokens, b.tokens, assume_unique=True)
        if (100 + THRESHOLD_PERCENT) * len(both) < THRESHOLD_PERCENT * (a.least + b.least):
            return
        common = np.zeros((len(a.members), len(b.members)), np.int64)
        for at in range(0, len(both), COLUMNS):
            some = both[at : at + COLUMNS]
            has = a.incidence(some)
            common += (has @ (has if a is b else b.incidence(some)).T).astype(np.int64)
        sizes = self.sizes[a.members][:, None] + self.sizes[b.members]
        i, j = np.nonzero((100 + THRESHOLD_PERCENT) * common >= THRESHOLD_PERCENT * sizes)
        ends = np.stack((self.component[a.members[i]], self.component[b.members[j]]))
        for x, y in np.unique(ends[:, ends[0] != ends[1]], axis=1).T.tolist():
            low, high = sorted((self.component[x], self.component[y]))
            if low != high:
                self.component[self.component == high] = low


class _Node:
    def __init__(self, members, children, bits, least, most, spare):
        self.members, self.children, self.bits = members, children, bits
        self.least, self.most, self.spare = least, most, spare

    @classmethod
    def leaf(cls, members: np.ndarray, sets: list[np.ndarray], width: int, rows: np.ndarray, numbers: np.ndarray) -> _Node:
        """``numbers`` are the tokens that other sets have, too, and ``rows`` the members they belong to."""
        bits, spare = np.zeros(width, bool), 0
        for tokens in sets:
            own = np.zeros(width, bool)
            own[tokens & np.uint64(width - 1)] = True
            spare = max(spare, len(tokens) - int(np.count_nonzero(own)))
            bits |= own
        sizes = [len(tokens) for tokens in sets]
        node = cls(members, [], np.packbits(bits), min(sizes), max(sizes), spare)
        by_token = np.argsort(numbers, kind="stable")
        node.rows, node.numbers = rows[by_token], numbers[by_token]
        node.tokens = np.unique(node.numbers)
        return node

    @classmethod
    def over(cls, children: list[_Node]) -> _Node:
        members, bits = np.concatenate([c.members for c in children]), np.bitwise_or.reduce([c.bits for c in children])
        return cls(members, children, bits, min(c.least for c in children), max(c.most for c in children), max(c.spare for c in children))

    def incidence(self, tokens: np.ndarray) -> np.ndarray:
        """A row for each member of a leaf: 1 for each of the sorted ``tokens`` that it has."""
        first, last = np.searchsorted(self.numbers, (tokens[0], tokens[-1] + 1))
        rows, numbers = self.rows[first:last], self.numbers[first:last]
        at = np.searchsorted(tokens, numbers)
        found = tokens[at] == numbers
        has = np.zeros((len(self.members), len(tokens)), np.float32)
        has[rows[found], at[found]] = 1
        return has

    def may_link(self, other: _Node) -> bool:
        """False if no member can share enough tokens with a member of ``other``."""
        if 100 * min(self.most, other.most) < THRESHOLD_PERCENT * max(self.least, other.least):
            return False
        # A set has at most ``spare`` tokens more than bits.
        overlap = int(np.bitwise_count(self.bits & other.bits).sum()) + min(self.spare, other.spare)
        return (100 + THRESHOLD_PERCENT) * overlap >= THRESHOLD_PERCENT * (self.least + other.least)


def _join_block(block: pa.Table) -> pa.Table:
    """(set_print, joined): each set of the block and the first set of its component."""
    prints, sets = [], []
    for row, tokens in zip(block.column("set_print").to_pylist(), shingle_sets(block.column("text"))):
        prints.append(row)
        sets.append(tokens)
    tree = SignatureTree(sets)
    return pa.table(
        {
            "cluster": block.column("cluster"),
            "set_print": pa.array(prints, pa.binary()),
            "joined": pa.array([prints[tree.root(i)] for i in range(len(sets))], pa.binary()),
        }
    )


_JOINED = "cluster binary, set_print binary, joined binary"


def _clusters(classes: DataFrame) -> DataFrame:
    """(node, component) of classes that share one of their rarest sketch entries."""
    entries = classes.select("set_print", "n_keys", F.size("sketch").alias("n"), F.explode("sketch").alias("entry"))
    common = entries.groupBy("entry").agg(F.count("*").alias("n_sets"), F.min("set_print").alias("hub")).where("n_sets > 1")
    found = (
        entries.join(common, "entry")
        .groupBy("set_print", "n_keys", "n")
        .agg(F.sort_array(F.collect_list(F.struct("n_sets", "entry", "hub"))).alias("entries"))
    )
    # Entries that no other set has are the rarest and come first; they need no join.
    used = F.greatest(F.lit(0), F.col("n_keys") - (F.col("n") - F.size("entries")))
    links = found.select("set_print", F.explode(F.slice("entries", F.lit(1), used)).alias("e"))
    return connected_components(links.select(F.col("set_print").alias("a"), F.col("e.hub").alias("b")))


def _block(*order: str) -> Column:
    """Numbers blocks of a cluster so that each holds a bounded number of shingles."""
    rows = Window.partitionBy("cluster").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.floor(F.sum("n_shingles").over(rows) / BLOCK_SHINGLES)


def _across_blocks(blocks: DataFrame, joined: DataFrame) -> DataFrame:
    """Links between blocks of the clusters that have more than one block."""
    large = blocks.groupBy("cluster").agg(F.max("block").alias("last")).where("last > 0").select("cluster")
    rows = blocks.join(large, "cluster")
    firsts = rows.join(joined.select(F.col("joined").alias("set_print")).distinct(), "set_print", "left_semi")
    among = firsts.withColumn("block", _block("set_print")).groupBy("cluster", "block").applyInArrow(_join_block, _JOINED)
    links = joined.select("cluster", "set_print", "joined").unionByName(among).checkpoint()
    parts = connected_components(links.select(F.col("set_print").alias("a"), F.col("joined").alias("b")))
    labelled = rows.join(parts.withColumnRenamed("node", "set_print"), "set_print", "left").withColumn(
        "component", F.coalesce("component", "set_print")
    )
    sizes = labelled.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    apart = labelled.join(main, "cluster").where("component <> main").drop("main", "component")
    apart = apart.withColumn("part", _block("set_print"))
    # Each part of the texts still apart meets every block of its cluster.
    pairs = rows.join(apart.select("cluster", "part").distinct(), "cluster").select("cluster", "block", "part", "set_print", "text")
    guests = apart.join(rows.select("cluster", F.col("block").alias("host")).distinct(), "cluster").select(
        "cluster", F.col("host").alias("block"), "part", "set_print", "text"
    )
    met = pairs.unionByName(guests).groupBy("cluster", "block", "part").applyInArrow(_join_block, _JOINED)
    return among.unionByName(met)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``id_column``, ``text_hash``, ``n_shingles``, ``component_id``, ``component``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included; ``component`` is a key of the component, null for empty sets.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text")
    )
    schema = "id long, text_hash long, n_shingles long, set_print binary, n_keys int, sketch array<long>"
    sketches = written(texts.mapInArrow(_sketches, schema), "shingle-sketches")
    classes = (
        sketches.where("set_print is not null")
        .groupBy("set_print")
        .agg(F.min(F.struct(F.coalesce("id", F.lit(2**63 - 1)).alias("id"), "text_hash", "n_shingles", "n_keys", "sketch")).alias("c"))
        .select("set_print", "c.*")
    )
    clusters = _clusters(classes).withColumnsRenamed({"node": "set_print", "component": "cluster"}).checkpoint()
    members = (
        classes.join(clusters, "set_print")
        .withColumn("entry", F.col("sketch")[0])
        .select("set_print", "cluster", "id", "text_hash", "n_shingles", _block("entry", "set_print").alias("block"))
    )
    members = written(members, "near-duplicate-members")
    if members.count() <= BROADCAST_MEMBERS:  # few enough to leave all other texts where they are
        members = F.broadcast(members)
    keyed = texts.withColumn("id", F.coalesce("id", F.lit(2**63 - 1)))
    blocks = written(keyed.join(members, ["id", "text_hash"]).select("cluster", "block", "set_print", "n_shingles", "text"), "near-duplicate-texts")
    joined = written(blocks.groupBy("cluster", "block").applyInArrow(_join_block, _JOINED), "near-duplicate-links")
    links = joined
    if not blocks.where("block > 0").isEmpty():
        links = joined.unionByName(_across_blocks(blocks, joined))
    parts = connected_components(links.select(F.col("set_print").alias("a"), F.col("joined").alias("b")))
    labelled = (
        sketches.select("id", "text_hash", "n_shingles", "set_print")
        .join(parts.withColumnRenamed("node", "set_print"), "set_print", "left")
        .withColumn("component", F.coalesce("component", "set_print"))
    )
    lowest = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("lowest"))
    return labelled.join(lowest, "component", "left").select(
        F.col("id").alias(id_column),
        "text_hash",
        "n_shingles",
        F.when(F.col("set_print").isNull(), F.col("id")).otherwise(F.col("lowest")).alias("component_id"),
        "component",
    )


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near duplicates: the smallest id of each component stays.

    All columns are kept.  Documents with an empty set stay; of rows equal in
    id and text, one stays.
    """
    labelled = near_duplicates(documents, id_column, text_column).where("component is not null")
    first = labelled.groupBy("component").agg(F.min(F.struct(F.coalesce(id_column, F.lit(2**63 - 1)).alias("i"), F.col("text_hash").alias("h"))).alias("f"))
    columns = F.struct(*(documents[c] for c in documents.columns)).alias("row")
    rows = documents.select(
        columns, F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("i"), F.xxhash64(text_column).alias("h")
    )
    place = F.row_number().over(Window.partitionBy("i", "h").orderBy("i"))
    others = labelled.select(F.coalesce(id_column, F.lit(2**63 - 1)).alias("i"), F.col("text_hash").alias("h")).distinct()
    dropped = others.join(first.select("f.i", "f.h"), ["i", "h"], "left_anti").withColumn("drop", F.lit(True))
    blank = ~F.coalesce(F.col("row")[text_column], F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = rows.withColumn("place", place).join(dropped, ["i", "h"], "left").where(F.col("drop").isNull() & ((F.col("place") == 1) | blank))
    return kept.select("row.*")
