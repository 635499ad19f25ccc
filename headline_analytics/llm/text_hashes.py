"""Vectorised hashes of words and byte ranges over Arrow text columns.

A block holds the UTF-8 bytes of several texts one after another.  Prefix sums
of ``table[byte] * R**position`` modulo 2**64 give the hash of any byte range
with one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_R = 0x9E3779B97F4A7C15 | 5  # odd, hence invertible modulo 2**64
_R_INVERSE = pow(_R, -1, 1 << 64)
_random = np.random.default_rng(20250301)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
#: True for bytes that belong to a word: all but space, tab, line breaks, \v and \f.
WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_powers: dict[int, np.ndarray] = {}


@dataclass
class TextBlock:
    """Rows ``first`` .. ``first + len(bounds) - 1`` of a column, as bytes."""

    first: int
    data: np.ndarray
    bounds: np.ndarray  # text i spans data[bounds[i]:bounds[i + 1]]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a text column into blocks of whole texts; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if large else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextBlock(row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """``R**i`` (or its inverse) for i below ``n``."""
    base = _R_INVERSE if inverse else _R
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data)), dtype=np.uint64, out=sums[1:])
    return sums


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent hashes of the byte ranges [start, end)."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def word_hashes(block: TextBlock, fold_case: bool = False, word_byte: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start in them."""
    solid = word_byte[block.data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    first, last = block.bounds[:-1], block.bounds[1:] - 1
    first, last = first[first < len(solid)], last[last >= 0]
    begins[first] = solid[first]  # a word ends where its text ends
    ends[last] = solid[last]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = prefix_sums(block.data, FOLDED_BYTE_VALUES if fold_case else BYTE_VALUES)
    return range_hashes(sums, begins, ends), np.searchsorted(begins, block.bounds)
