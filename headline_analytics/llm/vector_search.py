"""Exact top-k search by inner product with a three-phase uniform threshold.

Vectors are split into ``PARTS`` slices of their dimensions.  Each slice has its own
list of scores; the total of a pair is the sum over slices.

1. Each block of candidates gives, per query, the ``k`` best entries of every
   slice's list.  The ``k``-th best total among all of them is a safe cutoff: the
   true ``k``-th best total can't be lower.
2. An entry can only reach the cutoff if one of its slices reaches the cutoff
   divided by ``PARTS``, so that uniform threshold selects sufficient entries.
3. Their totals are resolved exactly; at most ``k`` for each query leave a block.

Queries meet candidates in blocks of bounded size.  Cutoffs travel with their
block of queries, so nothing that grows with the data is broadcast by hand.

Components become ``floor(SCALE * x)``.  Vectors that are null or hold null or
non-finite components take no part; vectors of different lengths aren't compared.
Ties go to the smaller id.  All rows that share a query's id count as the query
itself; other rows with equal ids each count.  Rows with a null id take no part.
Components and totals must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_analytics.llm.intermediate import written

SCALE = 1024
PARTS = 2
BLOCK_BYTES = 1 << 20
_BLOCKS_PER_SHARD = 16
_EXACT = 2.0**53  # sums of whole numbers below it are exact in floating point


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack usable vectors of equal length into blocks of quantised numbers."""
    n = 0
    for batch in batches:
        by_size: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        for key, vector in zip(batch.column("id").to_pylist(), batch.column("vector")):
            if key is None or not vector.is_valid or vector.values.null_count:
                continue
            values = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
            if np.isfinite(values).all():
                ids, vectors = by_size.setdefault(len(values), ([], []))
                ids.append(key)
                vectors.append(values)
        for size, (ids, vectors) in by_size.items():
            step = max(1, BLOCK_BYTES // (8 * max(size, 1)))
            for at in range(0, len(ids), step):
                name = f"{TaskContext.get().partitionId()}-{n}"
                n += 1
                data = np.stack(vectors[at : at + step]).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([size], pa.int32()), pa.array([ids[at : at + step]], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                    ["block", "size", "ids", "vectors"],
                )


_BLOCK = "block string, size int, ids array<long>, vectors binary"


class _Scores:
    """Scores of all pairs of two blocks: by slice at once, exact totals for chosen pairs only."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray):
        self.parts = [q @ v.T for q, v in zip(np.array_split(queries, PARTS, 1), np.array_split(vectors, PARTS, 1))]
        largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
        self.exact = largest < _EXACT
        # Rounding can lower a slice's score by less than this.
        self.slack = 0.0 if self.exact else 2 * largest * (queries.shape[1] + 1) / _EXACT
        self.whole = None if self.exact else (queries.astype(np.int64), vectors.astype(np.int64))

    def totals(self, query: int, chosen: np.ndarray) -> np.ndarray:
        if self.exact:
            return sum(part[query, chosen] for part in self.parts).astype(np.int64)
        queries, vectors = self.whole  # sums wrap around, so a total that fits 64 bits is right
        return vectors[chosen] @ queries[query]

    def sufficient(self, query: int, able: np.ndarray, cutoff: int) -> np.ndarray:
        """Of ``able``, the entries with a slice that reaches its share of the cutoff."""
        share = cutoff / PARTS - self.slack
        return able[np.logical_or.reduce([part[query, able] >= share for part in self.parts])]


def _matrix(row: dict, prefix: str) -> np.ndarray:
    return np.frombuffer(row[f"{prefix}vectors"]).reshape(len(row[f"{prefix}ids"]), row["size"])


def _scored(k: int):
    """Entries (query_id, vec_id, score) of pairs of blocks; with cutoffs, all phases apply."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                queries, vectors = _matrix(row, "q_"), _matrix(row, "")
                q_ids, ids = np.array(row["q_ids"], np.int64), np.array(row["ids"], np.int64)
                order = np.argsort(ids, kind="stable")
                ids, vectors = ids[order], vectors[order]
                scores = _Scores(queries, vectors)
                other = q_ids[:, None] != ids[None, :]
                cutoffs = row.get("cutoffs")
                found = [np.empty((3, 0), np.int64)]
                for j in range(len(q_ids)):
                    able = np.flatnonzero(other[j])
                    if cutoffs is None:
                        best = [able[np.argpartition(-part[j][able], k - 1)[:k]] if len(able) > k else able for part in scores.parts]
                        chosen = np.unique(np.concatenate(best))
                        totals = scores.totals(j, chosen)
                    else:
                        if cutoffs[j] is not None:
                            able = scores.sufficient(j, able, cutoffs[j])
                        totals = scores.totals(j, able)
                        first = np.lexsort((ids[able], ~totals))[:k]  # ~x falls as x rises, for every x
                        chosen, totals = able[first], totals[first]
                    found.append(np.stack([np.full(len(chosen), q_ids[j]), ids[chosen], totals]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["query_id", "vec_id", "score"])

    return entries


def _pairs(candidates: DataFrame, queries: DataFrame, shards: int) -> DataFrame:
    """Every block of queries with every block of candidates, dealt over ``shards`` keys for each vector length."""
    renamed = queries.withColumnsRenamed({"block": "q_block", "ids": "q_ids", "vectors": "q_vectors"})
    renamed = renamed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    dealt = candidates.withColumn("shard", F.pmod(F.hash("block"), F.lit(shards)))
    return dealt.join(renamed, ["size", "shard"]).drop("shard")


def _best(entries: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows of each query."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("is_query"))
    candidates = written(rows.select("id", "vector").mapInArrow(_blocks, _BLOCK), "vector-blocks")
    # Repeated query rows would give each of their entries twice.
    asked = rows.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = written(asked.mapInArrow(_blocks, _BLOCK), "query-blocks")
    entry, shards = "query_id long, vec_id long, score long", candidates.count() // _BLOCKS_PER_SHARD + 1
    gathered = _pairs(candidates, queries, shards).mapInArrow(_scored(k), entry)
    cutoffs = _best(gathered, k).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff"))
    places = queries.select("block", F.posexplode("ids").alias("place", "query_id"))
    by_block = (
        places.join(cutoffs, "query_id", "left").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "cutoff"))).alias("c"))
    )
    queries = queries.join(written(by_block.select("block", F.col("c.cutoff").alias("cutoffs")), "query-cutoffs"), "block")
    resolved = _pairs(candidates, queries, shards).mapInArrow(_scored(k), entry)
    return _best(resolved, k).select("query_id", "rank", "vec_id", "score")
