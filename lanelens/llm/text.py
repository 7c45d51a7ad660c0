"""Word and shingle hashing of whole Arrow columns of text with numpy.

Texts are handled as UTF-8 bytes.  All functions work on blocks of about a
megabyte, so memory stays flat however many rows an Arrow batch holds; only a
single text longer than that is taken at its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit integers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * _STEP)


# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False
# A-Z in lower case; every other byte as it is.
LOWER = np.arange(256)
LOWER[65:91] += 32
# The value of each byte of a word; white space counts nothing.
_VALUES = np.where(WORD_BYTES, stream(256, 1)[LOWER], np.uint64(0))
# The same with capital letters kept apart from small ones.
AS_WRITTEN = np.where(WORD_BYTES, stream(256, 1), np.uint64(0))
_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * n, _STEP | np.uint64(1), np.uint64)])
    return _powers


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, bytes, offsets of the rows in them); a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = _VALUES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of a block, lower-cased unless ``values`` say otherwise, and the row it stands in."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = WORD_BYTES[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    first[1:] |= ~inside[:-1]
    first &= inside
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    summands = values[data] * _powers_to(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(summands, starts)), np.searchsorted(offsets, starts, "right") - 1


def shingles(words: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` consecutive words of each row, as (row, hash) sorted by both.

    A row with fewer words, but not none, has its whole word sequence as its one shingle.
    """
    factors = stream(size, 2) | np.uint64(1)
    found, of = [], []
    if len(words) >= size:
        sums = sum(words[i:len(words) - size + 1 + i] * factors[i] for i in range(size))
        whole = rows[:len(rows) - size + 1] == rows[size - 1:]
        found.append(sums[whole])
        of.append(rows[:len(rows) - size + 1][whole])
    counts = np.bincount(rows, minlength=n_rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        starts = (np.cumsum(counts) - counts)[short]
        sums = counts[short].astype(np.uint64) * _STEP
        for i in range(size - 1):
            has = counts[short] > i
            sums[has] += words[starts[has] + i] * factors[i]
        found.append(sums)
        of.append(short)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, of_row = mix(np.concatenate(found)), np.concatenate(of)
    order = np.lexsort((hashes, of_row))
    hashes, of_row = hashes[order], of_row[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (of_row[1:] != of_row[:-1])]
    return of_row[new], hashes[new]
