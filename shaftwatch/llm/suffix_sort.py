"""Merge sort of suffixes, compared through hashes of their common extensions."""

from __future__ import annotations

import numpy as np

from shaftwatch.llm import textbytes


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray,
                     limit: int) -> np.ndarray:
    """Length of the longest common prefix of suffixes a and b, ``limit`` at most.

    Binary search over the length: each step compares two substring hashes.
    """
    low = np.zeros(len(a), np.int64)
    step = 1 << (limit.bit_length() - 1)
    while step:
        tried = low + step
        fits = tried <= limit
        tried = np.where(fits, tried, low)
        same = fits & (textbytes.substring_hashes(prefix, a, a + tried)
                       == textbytes.substring_hashes(prefix, b, b + tried))
        low = np.where(same, tried, low)
        step >>= 1
    return low


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, starts: np.ndarray,
                  bucket: np.ndarray, limit: int) -> np.ndarray:
    """Order that sorts ``starts`` by (bucket, first ``limit`` bytes of the suffix).

    Every suffix has ``limit`` bytes.  A bottom-up merge sort runs in all
    buckets at once: each suffix finds its place in the neighbouring run by
    binary search, and a comparison costs a logarithmic number of hash lookups.
    """
    order = np.argsort(bucket, kind="stable")
    if not len(order):
        return order
    grouped = bucket[order]
    new = np.append(True, grouped[1:] != grouped[:-1])
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(order)))
    width = 1
    while width < size.max():
        live = size > width
        first = np.repeat(begin[live], size[live])
        total = np.repeat(size[live], size[live])
        within = np.arange(len(first)) - np.repeat(np.cumsum(size[live]) - size[live], size[live])
        at = first + within
        run = within // width
        other = (run ^ 1) * width
        other_size = np.clip(total - other, 0, width)
        mine, right = starts[order[at]], (run & 1).astype(bool)
        low, high = np.zeros(len(at), np.int64), other_size.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            mid = (low[open_] + high[open_]) // 2
            a = mine[open_]
            b = starts[order[first[open_] + other[open_] + mid]]
            same = common_extension(prefix, a, b, limit)
            equal = same >= limit
            x = data[np.where(equal, a, a + same)]
            y = data[np.where(equal, b, b + same)]
            before = np.where(equal, right[open_], y < x)  # of equals, the left run's go first
            low[open_] = np.where(before, mid + 1, low[open_])
            high[open_] = np.where(before, high[open_], mid)
        place = first + (run & ~1) * width + within % width + low
        merged = order[at]
        order[place] = merged
        width *= 2
    return order


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int,
                  gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(members, class) of all starts whose next ``length`` bytes occur at another start.

    Starts whose first ``gram`` bytes are like no other's drop out; the rest
    are sorted as suffixes, and neighbours that share ``length`` bytes are
    equal.  Equality found through hashes is verified on the bytes.
    """
    prefix = textbytes.prefix_hashes(textbytes.byte_values(data))
    _, bucket, count = np.unique(textbytes.substring_hashes(prefix, starts, starts + gram),
                                 return_inverse=True, return_counts=True)
    members = np.flatnonzero(count[bucket] > 1)
    order = members[sort_suffixes(data, prefix, starts[members], bucket[members], length)]
    if not len(order):
        return order, order
    a, b = starts[order[:-1]], starts[order[1:]]
    same = common_extension(prefix, a, b, length) >= length
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    for at in range(0, len(same), 1 << 15):
        part = slice(at, at + (1 << 15))
        claimed = np.flatnonzero(same[part]) + at
        if (strings[a[claimed]] != strings[b[claimed]]).any():  # hashes collided
            return order, np.unique(strings[starts[order]], axis=0, return_inverse=True)[1].ravel()
    return order, np.cumsum(np.append(True, ~same)) - 1
