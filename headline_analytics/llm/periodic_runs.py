"""Detection and removal of periodic runs of words, such as a phrase repeated over and over.

A run is a stretch of words with smallest period q that spans at least
``MIN_REPEATS`` periods and ``MIN_WORDS`` words and that no neighbouring word extends.

1. For each octave of periods g .. 2g - 1, a text is cut into overlapping tiles
   whose size follows g, so that memory stays bounded for very long texts (a text
   of up to ``TILE_WORDS`` words is one tile for all octaves).
2. Tiles are solved independently.  A run is long enough to cover a boundary c, a
   multiple of g, such that the g words from c on return at c + q.  For all periods
   of an octave together, that compares each word with the one at its boundary.
   Where they agree, a Z-function (how far both places agree) forwards and
   backwards from the boundary gives the stretch, up to the tile's ends.
3. Spark shuffles the pieces by document and period and stitches those that overlap
   by a period or more.

Lengths of agreement come from hashes modulo two primes; two different stretches
agree with a chance below 1e-15.  Words are ``[^\\x20\\x09-\\x0D]+``.  Null and
empty texts have no words.  Repeated rows are handled one by one.  Other columns
of the input are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from headline_analytics.llm.intermediate import written
from headline_analytics.llm.text_hashes import text_blocks, word_hashes

MIN_REPEATS = 4
MIN_WORDS = 6
TILE_WORDS = 1 << 16
_PRIMES = (2**31 - 1, 2**31 - 19)
_BASES = (1_103_515_245, 1_812_433_253)
_PIECES = "array<struct<period long, start long, end long>>"
_powers: dict[int, np.ndarray] = {}
_factors = np.zeros(2, np.int64)


def _powers_of(base: int, prime: int, n: int) -> np.ndarray:
    """``base**i`` modulo ``prime`` for i below ``n``, kept for later calls."""
    known = _powers.get(prime, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate((known, known * np.uint64(pow(base, len(known), prime)) % np.uint64(prime)))
    _powers[prime] = known
    return known


def _least_factors(n: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``n``, kept for later calls."""
    global _factors
    if len(_factors) <= n:
        found = np.arange(2 * n)
        for p in range(2, int((2 * n) ** 0.5) + 1):
            if found[p] == p:
                multiples = found[p * p :: p]
                multiples[multiples == np.arange(p * p, 2 * n, p)] = p
        _factors = found
    return _factors


class _Agreement:
    """Tells how far two places of a word sequence agree."""

    def __init__(self, words: np.ndarray):
        self.sums = []
        for base, prime in zip(_BASES, _PRIMES):
            powers, p = _powers_of(base, prime, len(words) + 1), np.uint64(prime)
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words % p * powers[: len(words)] % p, dtype=np.uint64, out=sums[1:])
            self.sums.append((sums % p, powers, p))

    def same(self, a: np.ndarray, b: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Whether the ``n`` words from ``a`` on equal those from ``b`` on; a < b."""
        equal = np.ones(len(a), bool)
        for sums, powers, p in self.sums:
            equal &= (sums[a + n] + p - sums[a]) % p * powers[b - a] % p == (sums[b + n] + p - sums[b]) % p
        return equal

    def length(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on (or before them), at most ``room``."""
        found = np.zeros(len(a), np.int64)
        step = 1 << int(room.max(initial=0)).bit_length()
        while step := step >> 1:
            able = np.flatnonzero(found + step <= room)
            shift = -found[able] - step if back else found[able]
            found[able] += step * self.same(a[able] + shift, b[able] + shift, step)
        return found


def _has_smaller_period(agreement: _Agreement, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from ``at`` on consist of equal shorter parts."""
    least = _least_factors(int(period.max(initial=1)))
    found, rest = np.zeros(len(at), bool), period.copy()
    while (rest > 1).any():
        factor = least[rest]
        shorter = np.flatnonzero(rest > 1)
        part = period[shorter] // factor[shorter]
        found[shorter] |= agreement.same(at[shorter], at[shorter] + part, period[shorter] - part)
        rest[shorter] //= factor[shorter]
    return found


def _solve(words: np.ndarray, bounds: np.ndarray, octaves: list[int], whole: bool) -> np.ndarray:
    """Maximal periodic stretches of each tile: rows tile, period, start and end in it.

    Tile i spans ``words[bounds[i]:bounds[i + 1]]``.  A stretch that is too short
    to be a run is left out, unless it may go on beyond a tile that isn't a ``whole`` text.
    """
    agreement, sizes = _Agreement(words), np.diff(bounds)
    tile = np.repeat(np.arange(len(sizes)), sizes)
    index = np.arange(len(words))
    found = []
    for octave in octaves:
        g = 1 << octave
        index = index[sizes[tile[index]] >= MIN_REPEATS * g]
        first, end = bounds[tile[index]], bounds[tile[index] + 1]
        place = index - first
        boundary = index - (place & (g - 1)) - g
        hit = (place >= g) & (index + g <= end)
        hit &= words[index] == words[boundary]
        a, b, first, end = boundary[hit], index[hit], first[hit], end[hit]
        some = agreement.same(a, b, g)
        a, b, first, end = a[some], b[some], first[some], end[some]
        some = ~_has_smaller_period(agreement, a, b - a)
        a, b, first, end = a[some], b[some], first[some], end[some]
        start = a - agreement.length(a, b, a - first, back=True)
        stop = b + agreement.length(a, b, end - b)
        long = stop - start >= np.maximum(MIN_WORDS, MIN_REPEATS * (b - a))
        some = long if whole else long | (start == first) | (stop == end)
        found.append(np.stack([tile[a], b - a, start - first, stop - first])[:, some])
    return np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((4, 0), np.int64)


def _octaves(n: int) -> list[int]:
    return [k for k in range(n.bit_length()) if MIN_REPEATS << k <= n]


def _tiles(n: int, octave: int) -> Iterator[tuple[int, int]]:
    """Overlapping tiles of a text of ``n`` words for the periods of one octave.

    Neighbours share at least twice the largest period on each side of their border.
    """
    g = 1 << octave
    step, margin = max(TILE_WORDS, 8 * g), 4 * g
    for at in range(0, n, step):
        yield max(0, at - margin), min(n, at + step + margin)


def _tiled(words: np.ndarray) -> np.ndarray:
    """Periodic stretches (period, start, end) of one long text, tile by tile."""
    parts = []
    for octave in _octaves(len(words)):
        for lo, hi in _tiles(len(words), octave):
            _, period, start, end = _solve(words[lo:hi], np.array([0, hi - lo]), [octave], whole=False)
            parts.append(np.stack([period, start + lo, end + lo]))
    return np.concatenate(parts, axis=1)


def _pieces_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Per text: its number of words and its periodic stretches (period, start, end)."""
    for block in text_blocks(texts):
        words, bounds = word_hashes(block)
        sizes = np.diff(bounds)
        long = sizes > TILE_WORDS
        short = np.flatnonzero(~long)
        rows = _solve(words[np.repeat(~long, sizes)], np.append(0, np.cumsum(sizes[short])), _octaves(int(sizes[short].max(initial=0))), whole=True)
        at = np.searchsorted(short[rows[0]], np.arange(len(sizes) + 1))
        for i, n in enumerate(sizes.tolist()):
            yield n, _tiled(words[bounds[i] : bounds[i + 1]]) if long[i] else rows[1:, at[i] : at[i + 1]]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(_pieces_of(batch.column("text")))
        values = np.concatenate([table for _, table in found], axis=1) if found else np.empty((3, 0), np.int64)
        offsets = np.cumsum([0, *(table.shape[1] for _, table in found)])
        structs = pa.StructArray.from_arrays([pa.array(column) for column in values], ["period", "start", "end"])
        columns = [batch.column("id"), batch.column("text"), pa.array([n for n, _ in found], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "text", "n_words", "pieces"])


def _stitched(pieces: DataFrame) -> DataFrame:
    """Runs (row, start, length, period) of the pieces (row, period, start, end)."""
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(reached - F.col("start") < F.col("period"), F.lit(True))
    numbered = pieces.withColumn("fresh", fresh.cast("long")).withColumn("run", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("row", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    return runs.where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_REPEATS * F.col("period"))).select("row", "start", "length", "period")


@F.arrow_udf(StringType())
def collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The words of each text, joined by one space, with one period left of each run."""
    kept = []
    for text, own in zip(texts, runs):
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []
        if found := own.as_py():
            drop = np.zeros(len(words), bool)
            for run in found:
                drop[run["start"] + run["period"] : run["start"] + run["length"]] = True
            words = [words[i] for i in np.flatnonzero(~drop)]
        kept.append(b" ".join(words).decode("utf-8"))
    return pa.array(kept, pa.string())


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``runs`` (start, period, length) by start and period, and ``collapsed``.

    ``collapsed`` leaves the first period of each run; a word that any run drops is gone.
    Only texts with periodic stretches are shuffled.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    scanned = texts.mapInArrow(_scan, f"id {id_type}, text string, n_words long, pieces {_PIECES}")
    scanned = written(scanned.withColumn("row", F.monotonically_increasing_id()), "periodic-pieces")
    runs = _stitched(scanned.select("row", F.inline("pieces")))
    by_row = runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    none = F.array().cast("array<struct<start long, period long, length long>>")
    plain = scanned.where(F.size("pieces") == 0).withColumn("runs", none)
    joined = scanned.where(F.size("pieces") > 0).join(by_row, "row", "left").withColumn("runs", F.coalesce("runs", none))
    return plain.unionByName(joined).select(F.col("id").alias(id_column), "n_words", "runs", collapse("text", "runs").alias("collapsed"))
