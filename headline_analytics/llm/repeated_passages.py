"""Removal of passages that occur earlier in a corpus, by prefix doubling.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier (in a
document with a smaller id, or earlier in the same one) is removed.  Matches
never cross documents and are judged on the input, not on what is left.

A suffix array by prefix doubling ranks all positions by their next h bytes,
then by pairs of ranks at offset h, and drops positions whose rank is unique.
Here the same happens on positions that the content itself selects, one for
about 40 bytes, instead of on every byte:

1. Each string of ``LENGTH`` bytes selects the smallest hash among its strings of
   ``GRAM`` bytes, so equal strings select equal positions.  Neighbouring strings
   that select one position form a segment.
2. Spark sorts (rank of the gram, rank of the whole segment, position).
   Positions with a unique gram are done.  A segment equal to an earlier one
   repeats entirely; of the others, only the first of each kind goes on.
3. For those, the last ranking covers strings of the full length: they are
   grouped by gram in blocks of bounded size and sorted by hash and position.

Null and empty texts lose nothing.  Rows equal in id and text count as copies of
each other: the first stays, later ones repeat it.  A null id sorts last.  Other
columns of the input are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headline_analytics.llm.intermediate import written
from headline_analytics.llm.text_hashes import mix, prefix_sums, range_hashes, text_blocks

LENGTH = 100
GRAM = 24
_PLACE_BITS = np.uint64(24)
_PIECE = 1 << 22  # bytes of a very long text handled at once; below 2**24
_SORTED_AT_ONCE = 200_000  # segments of one task
_BLOCK_SEGMENTS = 20_000
_HOT_SEGMENTS = 10_000


def _segments(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Segments of the texts in ``data``: text, first string, strings, two hashes."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return {k: np.empty(0, np.int64) for k in ("text", "start", "n", "gram", "whole")}
    sums = prefix_sums(data)
    grams = range_hashes(sums, np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1))
    # The low bits hold the place, so that the minimum also tells where it is.
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, need = 1, LENGTH - GRAM + 1
    while width * 2 <= need:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[need - width : need - width + n])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.minimum(bounds, n)))
    inside = np.arange(n) + LENGTH <= bounds[text + 1]
    change = np.ones(n, bool)
    change[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(change)
    end = np.append(start[1:], n)
    start, end = start[inside[start]], end[inside[start]]
    place = (least[start] & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    whole = mix(range_hashes(sums, start, end + LENGTH - 1) + (place - start).astype(np.uint64))
    return {"text": text[start], "start": start - bounds[text[start]], "n": end - start, "gram": grams[place], "whole": whole}


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts; a very long text comes in overlapping pieces."""
    for block in text_blocks(texts):
        if len(block.data) <= _PIECE:
            yield block.first, 0, block.data, block.bounds
        else:
            for at in range(0, len(block.data), _PIECE):
                part = block.data[at : at + _PIECE + LENGTH - 1]
                yield block.first, at, part, np.array([0, len(part)])


def _ranked_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of all texts, reduced within the task before they are shuffled."""
    for batch in batches:
        ids, hashes = batch.column("id").to_numpy(zero_copy_only=False), batch.column("text_hash").to_numpy(zero_copy_only=False)
        found = []
        for first, offset, data, bounds in _pieces(batch.column("text")):
            part = _segments(data, bounds)
            part["text"], part["start"] = part["text"] + first, part["start"] + offset
            found.append(part)
            if sum(len(part["text"]) for part in found) >= _SORTED_AT_ONCE:
                yield _without_known(found, ids, hashes)
                found = []
        if found:
            yield _without_known(found, ids, hashes)


def _without_known(found: list[dict[str, np.ndarray]], ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """The segments as rows; those equal to an earlier one of ``found`` are marked."""
    rows = {k: np.concatenate([part[k] for part in found]) for k in found[0]}
    rows["id"], rows["text_hash"] = ids[rows["text"]], hashes[rows["text"]]
    key = mix(rows["gram"].astype(np.uint64)) + rows["whole"].astype(np.uint64)
    known = np.zeros(len(key), bool)
    order = np.lexsort((rows["start"], rows["text_hash"], rows["id"], key))
    same = key[order][1:] == key[order][:-1]
    moved = np.zeros(len(key), bool)
    for column in ("id", "text_hash", "start"):
        moved[1:] |= rows[column][order][1:] != rows[column][order][:-1]
    known[order[1:]] = same
    # Rows equal in id and text give equal positions, which don't repeat each other here.
    runs = np.flatnonzero(np.append(True, ~same)) if len(key) else np.empty(0, np.int64)
    shifted = np.add.accumulate(moved)
    first_shift = np.repeat(shifted[runs], np.diff(np.append(runs, len(key))))
    known[order] &= shifted != first_shift
    # Positions already known to repeat need no rank: random ones spread them evenly.
    gram = np.where(known, key * np.uint64(0x9E3779B97F4A7C15) + rows["id"].astype(np.uint64), rows["gram"])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(gram.astype(np.uint64).view(np.int64)),
            pa.array(rows["whole"].astype(np.uint64).view(np.int64)),
            pa.array(rows["id"].astype(np.int64)),
            pa.array(rows["text_hash"].astype(np.int64)),
            pa.array(rows["start"].astype(np.int64)),
            pa.array(rows["n"].astype(np.int32)),
            pa.array(known),
        ],
        ["gram", "whole", "id", "text_hash", "start", "n", "known"],
    )


def _full_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all strings of the segments that earlier rankings left open."""
    for batch in batches:
        rows = {k: [] for k in ("gram", "part", "id", "text_hash", "start", "strings")}
        ids, hashes = batch.column("id").to_pylist(), batch.column("text_hash").to_pylist()
        segments = batch.column("segments")
        for block in text_blocks(batch.column("text"), 1):  # one text each
            i = block.first
            own = segments[i].values
            gram, parts, start, n = (own.field(k).to_numpy(zero_copy_only=False) for k in ("gram", "parts", "start", "n"))
            sums = prefix_sums(block.data)
            for g, p, s, m in zip(gram.tolist(), parts.tolist(), start.tolist(), n.tolist()):
                at = np.arange(s, s + m)
                strings = range_hashes(sums, at, at + LENGTH)
                # A gram with very many segments is dealt out by string.
                split = [(0, s, strings)] if p == 1 else [(int(h % np.uint64(p)), s + k, strings[k : k + 1]) for k, h in enumerate(strings)]
                for part, first, some in split:
                    for name, value in zip(rows, (g, part, ids[i], hashes[i], first, some.view(np.int64))):
                        rows[name].append(value)
        offsets = np.cumsum([0, *map(len, rows["strings"])])
        strings = np.concatenate(rows["strings"]) if rows["strings"] else np.empty(0, np.int64)
        columns = [pa.array(rows[k], pa.int64()) for k in list(rows)[:-1]]
        yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(strings))], list(rows))


def _later_strings(block: pa.Table) -> pa.Table:
    """Runs of strings that also start earlier, among the strings of a block."""
    lists = block.column("strings").combine_chunks()
    counts = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(counts)), counts)
    columns = {k: block.column(k).to_numpy() for k in ("gram", "id", "text_hash", "start")}
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = columns["start"][row] + within
    gram = columns["gram"].astype(np.int64).view(np.uint64)
    key = mix(lists.flatten().to_numpy().view(np.uint64) + mix(gram)[row])
    order = np.lexsort((start, columns["text_hash"][row], columns["id"][row], key))
    heads = np.ones(len(row), bool)
    heads[1:] = key[order][1:] != key[order][:-1]
    head = order[np.maximum.accumulate(np.where(heads, np.arange(len(row)), 0))]
    own = np.zeros(len(row), bool)
    own[order] = (start[head] != start[order]) | (row[head] != row[order]) & (
        (columns["id"][row[head]] != columns["id"][row[order]]) | (columns["text_hash"][row[head]] != columns["text_hash"][row[order]])
    )
    begins = own.copy()
    begins[1:] &= ~own[:-1] | (row[1:] != row[:-1])
    ends = own.copy()
    ends[:-1] &= ~own[1:] | (row[1:] != row[:-1])
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    return pa.table(
        {
            "id": columns["id"][row[begins]],
            "text_hash": columns["text_hash"][row[begins]],
            "start": start[begins],
            "n": (ends - begins + 1).astype(np.int32),
        }
    )


def _keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
        F.col(text_column).alias("text"),
    )


def repeated_strings(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text_hash, repeats): per text, runs of strings that also start earlier.

    A run (start, n) stands for the ``n`` strings of ``LENGTH`` bytes that start at
    byte ``start`` and after.  Texts without repeats are left out.
    """
    texts = _keyed(documents, id_column, text_column)
    schema = "gram long, whole long, id long, text_hash long, start long, n int, known boolean"
    by_gram = Window.partitionBy("gram")
    ranked = texts.mapInArrow(_ranked_positions, schema).select(
        "*",
        (F.min("whole").over(by_gram) != F.max("whole").over(by_gram)).alias("several"),
        F.count("*").over(by_gram).alias("n_gram"),
        F.rank().over(Window.partitionBy("gram", "whole").orderBy("id", "text_hash", "start")).alias("rank"),
    )
    repeats = (F.col("rank") > 1) | F.col("known")
    ranked = written(
        ranked.where(repeats | F.col("several")).select(
            "id", "text_hash", "start", "n", F.when(~repeats, F.col("gram")).alias("gram"), F.ceil(F.col("n_gram") / _HOT_SEGMENTS).alias("parts")
        ),
        "ranked-positions",
    )
    unresolved = ranked.where("gram is not null")
    size = unresolved.agg(F.sum(F.when(F.col("parts") > 1, F.col("n")).otherwise(1))).first()[0] or 0
    segments = unresolved.groupBy("id", "text_hash").agg(F.collect_set(F.struct("gram", "parts", "start", "n")).alias("segments"))
    strings = texts.join(segments, ["id", "text_hash"]).mapInArrow(
        _full_strings, "gram long, part long, id long, text_hash long, start long, strings array<long>"
    )
    block = F.pmod(F.xxhash64("gram", "part"), F.lit(size // _BLOCK_SEGMENTS + 1))
    later = strings.groupBy(block.alias("block")).applyInArrow(_later_strings, "id long, text_hash long, start long, n int")
    runs = ranked.where("gram is null").select("id", "text_hash", "start", "n").unionByName(later)
    return runs.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "n")).alias("repeats"))


def _cut(as_text: bool) -> Column:
    kind = pa.string() if as_text else pa.binary()

    @F.arrow_udf(f"kept {'string' if as_text else 'binary'}, n_removed long, n_spans long")
    def cut(texts: pa.Array, repeats: pa.Array, copies: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, runs, copy in zip(texts, repeats, copies):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            if copy.as_py() > 1 and len(data) >= LENGTH:
                merged = [(0, len(data))]
            else:
                merged = []
                for start, end in sorted((r["start"], r["start"] + r["n"] + LENGTH - 1) for r in runs.as_py() or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
                    else:
                        merged.append((start, end))
            at, rest = 0, []
            for start, end in merged:
                rest.append(data[at:start])
                at = end
            left = b"".join(rest) + data[at:]
            kept.append(left.decode("utf-8", "ignore") if as_text else left)
            removed.append(len(data) - len(left))
            spans.append(len(merged))
        return pa.StructArray.from_arrays(
            [pa.array(kept, kind), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"]
        )

    return cut.asNondeterministic()  # else a filter on its result runs it a second time, in a worker of its own


def _with_cut(rows: DataFrame, repeats: DataFrame, as_text: bool) -> DataFrame:
    """``rows`` (id, text_hash, text, ...) with a column ``cut``."""
    copy = F.row_number().over(Window.partitionBy("id", "text_hash").orderBy("id"))
    joined = rows.withColumn("copy", copy).join(repeats, ["id", "text_hash"], "left")
    return joined.withColumn("cut", _cut(as_text)("text", "repeats", "copy"))


def cut_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, n_bytes, n_removed, n_spans and ``kept`` (the remaining bytes)."""
    repeats = repeated_strings(documents, id_column, text_column)
    cut = _with_cut(_keyed(documents, id_column, text_column), repeats, as_text=False)
    return cut.select(
        F.when(F.col("id") != 2**63 - 1, F.col("id")).alias(id_column),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        "cut.kept",
    )


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts.

    All columns are kept.  Characters that a cut divides are dropped.  Documents
    of which nothing is left are dropped; those that had no text before stay.
    """
    repeats = repeated_strings(documents, id_column, text_column)
    row = F.struct(*(documents[c] for c in documents.columns)).alias("row")
    rows = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"), row
    )
    cut = _with_cut(rows, repeats, as_text=True).where("cut.n_removed = 0 or cut.kept <> ''")
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("text"))
    return cut.select(*(text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in documents.columns))
