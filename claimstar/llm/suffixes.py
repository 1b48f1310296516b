"""Suffix arrays and common prefixes of byte strings, in numpy."""

from __future__ import annotations

import numpy as np

_BYTE_SHIFTS = np.arange(56, -8, -8).astype(np.uint64)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out |= padded[k : k + len(data)] << np.uint64(56 - 8 * k)
    return out


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Larsson-Sadakane refinement: suffixes with equal first h bytes form a group.
    Each step sorts only groups of two or more, by the rank of the suffix h bytes
    further on, which doubles h.
    """
    n = len(data)
    words = _words(data)
    order = np.argsort(words, kind="stable")
    opens = np.ones(n + 1, bool)
    opens[1:n] = words[order[1:]] != words[order[:-1]]
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(opens[:n], np.arange(n), 0))
    rank[n] = -1
    h = 8
    while True:
        open_groups = np.flatnonzero(~(opens[:n] & opens[1:]))
        if not len(open_groups):
            return order
        suffixes = order[open_groups]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + h, n)] + 1
        by = np.argsort(key, kind="stable")
        order[open_groups], key = suffixes[by], key[by]
        opens[open_groups] = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.maximum.accumulate(np.where(opens[open_groups], np.arange(len(key)), 0))
        rank[order[open_groups]] = open_groups[first]
        h *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int, lanes: int = 4096) -> np.ndarray:
    """Bytes, `depth` at most, that each suffix shares with the one before it in
    the suffix array; indexed like `order`.

    Kasai's scan: going one position on in the text loses at most one byte of the
    common prefix. Many stretches of the text are scanned in step, eight bytes at
    a time.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    words = np.concatenate([_words(data), np.zeros(depth + 8, np.uint64)])
    stretch = -(-n // lanes)
    at = np.arange(0, n, stretch)
    ends = np.minimum(at + stretch, n)
    held = np.zeros(len(at), np.int64)
    shared = np.zeros(n, np.int64)
    while len(at):
        other = before[at]
        differ = words[at + held] ^ words[np.maximum(other, 0) + held]
        equal = (differ[:, None] >> _BYTE_SHIFTS == 0).sum(1)
        length = np.where(other < 0, 0, np.minimum(held + equal, np.minimum(depth, n - np.maximum(at, other))))
        done = (equal < 8) | (other < 0) | (length < held + equal) | (length >= depth)
        shared[at[done]] = length[done]
        held = np.where(done, np.maximum(length - 1, 0), length)
        at = at + done
        keep = at < ends
        if not keep.all():
            at, ends, held = at[keep], ends[keep], held[keep]
    return shared[order]
