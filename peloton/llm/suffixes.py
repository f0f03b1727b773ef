"""Suffix arrays by induced sorting, and common prefixes in text order, on whole numpy blocks at a time."""

from __future__ import annotations

import numpy as np

from peloton.session import ship_with_tasks

ship_with_tasks(__name__)


def _rank_among_equals(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each element's number among equal ones before it; the distinct values and their counts."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    edges = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    first = np.zeros(len(edges) + 1, np.int64)
    first[1:] = edges
    counts = np.full(len(first), len(values))
    counts[:-1] = edges
    counts -= first
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values)) - np.repeat(first, counts)
    return rank, ordered[first], counts


def _induce(text: np.ndarray, array: np.ndarray, wanted: np.ndarray, edges: np.ndarray, step: int) -> None:
    """Place the suffix before each sorted one, if it is of the wanted kind, at the free edge of its bucket.

    step 1 goes from the start and fills buckets from their heads, step -1 goes
    from the end and fills them from their tails. A block is taken as far as
    nothing that it places falls into the block itself.
    """
    view = array[::step]
    edges = edges.copy() if step == 1 else len(array) - edges
    at, size = 0, 1024
    while at < len(view):
        end = min(at + size, len(view))
        source = np.flatnonzero(view[at:end] > 0)
        before = view[at:end][source] - 1
        kind = wanted[before]
        source, before = source[kind], before[kind]
        if len(before):
            rank, chars, counts = _rank_among_equals(text[before])
            place = edges[text[before]] + rank
            stop = min(end, int(place.min()))
            if stop < end:
                keep = source < stop - at
                before, place = before[keep], place[keep]
                chars, counts = np.unique(text[before], return_counts=True)
            view[place] = before
            edges[chars] += counts
            size = min(size * 2, 1 << 16) if stop == end else max(64, 2 * (stop - at))
            end = stop
        else:
            size = min(size * 2, 1 << 16)
        at = end


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; the text ends with its one smallest character, 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    if text.max() < 1 << 16:
        text = text.astype(np.uint16)  # numpy sorts these by radix
    # A suffix is small if it sorts before the next one; equal characters decide as the next different one does.
    turn = np.flatnonzero(text[:-1] != text[1:])
    small = np.ones(n, bool)
    small[:-1] = (text[turn] < text[turn + 1])[np.searchsorted(turn, np.arange(n - 1))]
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    counts = np.bincount(text)
    tails = np.cumsum(counts)
    heads = tails - counts

    def sorted_from(starts: np.ndarray) -> np.ndarray:
        """All suffixes, induced from the leftmost small ones in the given order."""
        array = np.full(n, -1, np.int64)
        rank, chars, sizes = _rank_among_equals(text[starts])
        inside = np.zeros(len(counts), np.int64)
        inside[chars] = sizes
        array[tails[text[starts]] - inside[text[starts]] + rank] = starts
        _induce(text, array, ~small, heads, 1)
        array[small[array] & (array >= 0)] = -1
        array[0] = n - 1
        free = tails.copy()
        _induce(text, array, small & (np.arange(n) < n - 1), free, -1)
        return array

    # Sort the substrings between leftmost small suffixes, and name them by rank.
    array = sorted_from(leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = array[is_leftmost[array]]
    length = np.zeros(n, np.int64)
    length[leftmost] = np.diff(np.r_[leftmost, n - 1]) + 1
    new = np.ones(len(order), bool)
    same = np.flatnonzero(length[order[1:]] == length[order[:-1]])
    sizes = length[order[same]]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    differs = text[np.repeat(order[same], sizes) + within] != text[np.repeat(order[same + 1], sizes) + within]
    if len(same):
        new[same + 1] = np.logical_or.reduceat(differs, np.cumsum(sizes) - sizes)
    names = np.zeros(n, np.int64)
    names[order] = np.cumsum(new) - 1
    if new.all():
        return sorted_from(order)
    return sorted_from(leftmost[suffix_array(names[leftmost])])


def permuted_common_prefixes(text: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order, its common prefix with the one sorted before it, and that one's start.

    Where both suffixes follow equal characters, the prefix is one shorter than
    that of the suffix before in the text. Only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[array[1:]] = array[:-1]
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    start = np.flatnonzero(~follows)
    common = np.zeros(len(start), np.int64)
    active, step = np.flatnonzero(before[start] >= 0), 8
    while len(active):
        a, b = start[active] + common[active], before[start[active]] + common[active]
        reach = np.arange(step)
        equal = text[np.minimum(a[:, None] + reach, n - 1)] == text[np.minimum(b[:, None] + reach, n - 1)]
        equal &= (np.maximum(a, b)[:, None] + reach) < n
        got = np.where(equal.all(1), step, equal.argmin(1))
        common[active] += got
        active, step = active[got == step], min(step * 2, 256)
    nearest = np.cumsum(~follows) - 1
    return common[nearest] - (np.arange(n) - start[nearest]), before


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Per text, whether the string of `length` bytes at each start also starts anywhere else in the texts."""
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 2
    starts = np.cumsum(np.r_[0, sizes[:-1] + 1])
    joined[starts + sizes] = 1
    joined = np.r_[joined, 0]
    prefixes, before = permuted_common_prefixes(joined, suffix_array(joined))
    repeated = prefixes >= length
    repeated[before[np.flatnonzero(repeated)]] = True
    return [repeated[s : s + max(0, n - length + 1)] for s, n in zip(starts, sizes, strict=True)]
