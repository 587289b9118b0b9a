"""Vectorised access to the UTF-8 bytes of a column of texts.

The operators that read every byte of a corpus receive Arrow batches.  These
helpers expose a batch as one flat byte array with document offsets, cut it
into slices of bounded size, and give prefix polynomial hashes, with which the
hash of any substring costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_RANDOM = np.random.default_rng(20250901)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, 5 modulo 8: its powers repeat only after 2**62
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents that hold about ``size`` bytes, one document at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    known = _powers[base]
    if len(known) < n:
        factors = np.full(max(n, 2 * len(known)), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix sums of value * base**position; one entry more than values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=out[1:])
    return out


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def substring_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each [start, end); it doesn't depend on where the substring lies."""
    return (prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start]


def window_hashes(prefix: np.ndarray, width: int) -> np.ndarray:
    """Hash of every substring of ``width`` values."""
    n = max(len(prefix) - width, 0)
    return (prefix[width:] - prefix[:n]) * powers(_INVERSE, len(prefix))[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread all bits of a hash over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _letter_table() -> np.ndarray:
    """Lower-case letters for ASCII, bytes of longer characters as they are, else a blank."""
    table = np.full(256, 32, np.uint8)
    for c in range(ord("a"), ord("z") + 1):
        table[c] = table[c - 32] = c
    table[128:] = np.arange(128, 256)
    return table


_LETTERS = _letter_table()


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with all but letters turned into single blanks, and in lower case.

    Lower case reaches ASCII and the accented Latin letters of the block after
    it.  Each text ends in a blank, so no word crosses texts.
    """
    sizes = np.diff(offsets)
    new = np.full(len(data) + len(sizes), 32, np.uint8)
    at = np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)
    new[at] = _LETTERS[data]
    upper = (new[:-1] == 0xC3) & (new[1:] >= 0x80) & (new[1:] <= 0x9E) & (new[1:] != 0x97)
    new[1:][upper] += 32
    keep = new != 32
    keep[1:] |= keep[:-1]
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets + np.arange(len(offsets))]
    return new[keep], ends


def words(clean: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of every word of texts cleaned by ``letters``."""
    blank = np.flatnonzero(clean == 32)
    start = np.concatenate([[0], blank[:-1] + 1])[:len(blank)]
    hashes = mixed(substring_hashes(prefix_hashes(byte_values(clean)), start, blank))
    return hashes, np.searchsorted(ends, start, "right") - 1
