"""NumPy helpers over Arrow string columns: whole texts as byte arrays, tokens and substring hashes.

A column is worked on in blocks of whole texts, so memory follows the block
size or the longest single text, never the batch.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)


def is_space() -> np.ndarray:
    """Bytes that separate words: space and the controls from tab to carriage return."""
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes of all texts, n + 1 offsets) for consecutive texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


class SubstringHashes:
    """64-bit hashes of any substrings of one byte array, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(len(data) + 1)
        symbols = mixed(np.arange(1, 257, dtype=np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(symbols[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of equal non-zero kinds that stay inside one text: starts, ends, index of the text."""
    if len(kinds) == 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    edge = np.empty(len(kinds), bool)
    edge[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:])
    inner = offsets[:-1]
    edge[inner[inner < len(kinds)]] = True
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(kinds))
    real = kinds[starts] != 0
    starts, ends = starts[real], ends[real]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between separators: starts, ends, index of the text."""
    return runs((~is_space()[data]).astype(np.uint8), offsets)
