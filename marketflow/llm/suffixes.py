"""Suffix arrays of byte strings by two-stage sorting."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly. Every
    other suffix follows from the place of its successor: buckets are scanned
    in the order of their first byte, and each scan hands the suffixes that
    start one byte earlier to their own buckets, already in order. The order
    among suffixes that agree in ``depth`` bytes is arbitrary.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    changes = np.flatnonzero(np.diff(text.astype(np.int16)))
    run_ends = np.append(changes, n - 1)
    after = np.append(text[changes + 1].astype(np.int16), -1)
    rises = np.repeat(after > text[run_ends], np.diff(run_ends, prepend=-1))

    padded = np.append(text, np.zeros(depth, np.uint8))
    direct = np.flatnonzero(rises)
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(keys.view(f"S{depth}").ravel(), kind="stable")]
    starts = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[n - 1]].append(np.array([n - 1]))
    order = []
    for byte in np.flatnonzero(np.bincount(text, minlength=256)).tolist():
        bucket = []
        part = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(part):
            bucket.append(part)
            before = part[part > 0] - 1
            part = before[(text[before] == byte) & ~rises[before]]
        bucket.append(direct[starts[byte]:starts[byte + 1]])
        found = np.concatenate(bucket)
        order.append(found)
        before = found[found > 0] - 1
        first = text[before]
        higher = (first > byte) & ~rises[before]
        before, first = before[higher], first[higher]
        sort = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[sort])) + 1
        for group in np.split(before[sort], cuts):
            if len(group):
                waiting[text[group[0]]].append(group)
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the prefix that each suffix in ``order`` shares with the one
    before it, counted up to ``depth`` in steps of eight bytes."""
    padded = np.append(text, np.zeros(depth + 8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    shared = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    for step in range(0, depth, 8):
        alive = alive[words[order[alive] + step] == words[order[alive - 1] + step]]
        shared[alive] = step + 8
    return shared


def repeated_windows(pieces: list[bytes], owners: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece of text, the offsets whose next ``length`` bytes also
    start at another place. A piece lies at ``starts`` in the text of its
    owner; the same place seen through two pieces is one. ``length`` must be
    a multiple of eight."""
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    begin = np.cumsum(sizes) - sizes
    order = suffix_order(text, length)
    same = common_prefixes(text, order, length) >= length
    group = np.cumsum(~same) - 1
    piece = np.searchsorted(begin, order, side="right") - 1
    offset = order - begin[piece]
    whole = offset + length < sizes[piece]
    group, piece, offset = group[whole], piece[whole], offset[whole]
    place = owners[piece].astype(np.int64) << 40 | (starts[piece] + offset)
    if not len(place):
        return [np.zeros(0, np.int64)] * len(pieces)
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    several = np.minimum.reduceat(place, heads) != np.maximum.reduceat(place, heads)
    hit = np.repeat(several, np.diff(np.append(heads, len(group))))
    piece, offset = piece[hit], offset[hit]
    sort = np.lexsort((offset, piece))
    return np.split(offset[sort], np.searchsorted(piece[sort], np.arange(1, len(pieces))))
