"""Merkle manifest of a dataset: proofs that a row belongs to it unchanged.

Every row is a leaf, the digest of its fields.  The leaves of each tree (for
example one per language) are ordered by id; every ``FANOUT`` neighbours become
one node, the digest of theirs, until one node is left, the subroot.  Subroots
form one more tree in the order of their names, whose root stands for the dataset.

Neighbours are found by windows: per level, ``lag`` and ``lead`` at fixed offsets
give a node's siblings, masked by its slot in the run and by the run's length, and
the first node of each run hashes its parent.  Windows cover blocks of bounded
size, so a tree that holds most of the rows is spread over many tasks.  Rows are
numbered by range partitions, never in one task.

A null tree is a tree of its own and comes first.  Repeated rows are leaves of
their own; null ids come first in their tree; rows with equal ids are ordered by
their digests.  An empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_analytics.llm.intermediate import written

FANOUT = 8
_BLOCK = FANOUT**3


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record; lengths before the values keep fields apart, ``-`` stands for null."""

    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` in their tree, from 0, and the tree's size ``n``."""
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = written(sorted_rows.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    placed = placed.withColumn("part", F.shiftright("row", 33))
    sizes = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    starts = sizes.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return placed.join(starts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests ``before`` and ``after`` them in their run."""
    near = Window.partitionBy("tree", F.floor(F.col("at") / _BLOCK)).orderBy("at")
    slot = F.col("at") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("n") - F.col("at") + slot)
    nothing = F.lit("")
    before = [F.when(slot >= k, F.lag("digest", k).over(near)).otherwise(nothing) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(near)).otherwise(nothing) for k in range(1, FANOUT)]
    return nodes.withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees, from the leaves up to where each tree has one node."""
    levels = []
    while True:
        levels.append(written(_with_siblings(nodes), "manifest-level"))
        inner = levels[-1].where("n > 1")
        if inner.isEmpty():
            return levels
        nodes = inner.where(F.col("at") % FANOUT == 0).select(
            "tree",
            F.floor(F.col("at") / FANOUT).alias("at"),
            F.ceil(F.col("n") / FANOUT).alias("n"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of the last node of each tree."""
    tops = levels[0]
    for level in levels[1:]:
        tops = tops.unionByName(level, allowMissingColumns=True)
    return tops.where("n = 1").select("tree", "digest")


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``tops`` (tree, path, subroot, root), their paths extended down to each leaf."""
    reached = None
    for level in reversed(levels):
        found = level.where("n = 1").join(tops, "tree")
        if reached is not None:
            parents = reached.select("tree", F.col("at").alias("parent"), "path", "subroot", "root")
            inner = level.where("n > 1").withColumn("parent", F.floor(F.col("at") / FANOUT)).join(parents, ["tree", "parent"]).drop("parent")
            found = found.unionByName(inner.withColumn("path", F.concat(F.array(F.struct("before", "after")), "path")))
        reached = found
    return reached.drop("before", "after", "at", "n")


def manifest(documents: DataFrame, leaf: Column, tree: Column, id_column: str = "doc_id", **also: Column) -> DataFrame:
    """Per row: its id, ``leaf``, ``subroot``, ``root``, ``path``, and the columns ``also``.

    ``path`` holds, from the leaf up to the root, the digests before and after the
    row's node in each run: what :func:`folded` needs to check a copy of the row.
    """
    name = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))  # never null, in the same order
    leaves = documents.select(name.alias("tree"), F.col(id_column).alias("id"), leaf.alias("digest"), F.struct(F.lit(0), *(c.alias(n) for n, c in also.items())).alias("also"))
    levels = _levels(_numbered(written(leaves, "manifest-records"), "id", "digest"))  # written, as range partitions read their input twice
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _levels(_numbered(subroots, "name"))
    no_path = F.array().cast("array<struct<before string, after string>>")
    root = _tops(upper).select("tree", no_path.alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    tops = _with_paths(upper, root).select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    rows = _with_paths(levels, written(tops, "manifest-subroots"))
    return rows.select(F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", "path", *(F.col("also")[n].alias(n) for n in also))
