"""Suffix arrays in numpy by induced sorting.

A suffix is of type S if it is smaller than the one after it, else of type L.
Once the leftmost S suffixes of all runs (LMS) are in order, one sweep over the
first symbols in ascending order places all L suffixes, and one in descending
order all S suffixes. Each sweep moves whole buckets at a time, so the work is
linear and runs at array speed.
"""

from __future__ import annotations

import numpy as np

#: Reduced strings with more symbols than this are ordered by doubling: a sweep pays for every bucket.
MOST_BUCKETS = 2_000


def suffix_types(s: np.ndarray) -> np.ndarray:
    """True for type S. The last symbol must be smaller than all others."""
    n = len(s)
    differs = np.flatnonzero(s[1:] != s[:-1])
    at = differs[np.searchsorted(differs, np.arange(n - 1))]
    return np.append(s[at] < s[at + 1], True)


def _sweep(
    s: np.ndarray, seeds: dict[int, np.ndarray], wanted: np.ndarray, symbols: list[int]
) -> dict[int, np.ndarray]:
    """Place the suffixes of one type, bucket by bucket in the order of ``symbols``.

    ``seeds[c]`` are the suffixes of bucket c already in sweep order, scanned
    after those placed there; ``wanted`` marks the type to place.
    """
    waiting: dict[int, list[np.ndarray]] = {c: [] for c in symbols}
    placed: dict[int, np.ndarray] = {}

    def hand_on(suffixes: np.ndarray, c: int) -> np.ndarray:
        """Send the predecessors to their buckets; return those that belong to bucket ``c`` itself."""
        before = suffixes[suffixes > 0] - 1
        before = before[wanted[before]]
        first = s[before]
        same = before[first == c]
        others, first = before[first != c], first[first != c]
        order = np.argsort(first, kind="stable")
        others, first = others[order], first[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        if len(first):
            for part, symbol in zip(np.split(others, cuts), first[np.concatenate([[0], cuts])].tolist()):
                waiting[symbol].append(part)
        return same

    for c in symbols:
        found, front = [], np.concatenate(waiting.pop(c) or [np.zeros(0, np.int64)])
        while len(front):
            found.append(front)
            front = hand_on(front, c)
        placed[c] = np.concatenate(found) if found else np.zeros(0, np.int64)
        if c in seeds:
            hand_on(seeds[c], c)
    return placed


def _by_symbol(s: np.ndarray, suffixes: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(s[suffixes], kind="stable")
    suffixes = suffixes[order]
    first = s[suffixes]
    cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
    return dict(zip(first[np.concatenate([[0], cuts])].tolist(), np.split(suffixes, cuts)))


def induced_order(s: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the given order of LMS suffixes induces."""
    symbols = np.unique(s).tolist()
    larger = _sweep(s, _by_symbol(s, lms), ~small, symbols)
    smaller = _sweep(s, {c: x[::-1] for c, x in larger.items()}, small, symbols[::-1])
    last = np.array([len(s) - 1])  # nothing precedes it in order, so no sweep places it
    return np.concatenate([last, *[part for c in symbols for part in (larger[c], smaller[c][::-1])]])


def _names(s: np.ndarray, order: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Number the LMS substrings, given in order, so that equal ones share a number."""
    end = np.empty(len(s), np.int64)
    end[lms] = np.append(lms[1:], len(s) - 1)
    length = end[order] - order + 1
    same = length[1:] == length[:-1]
    active = np.flatnonzero(same)
    k = 0
    while len(active):
        a, b = order[active], order[active + 1]
        equal = s[a + k] == s[b + k]
        same[active[~equal]] = False
        k += 1
        active = active[equal & (length[active] > k)]
    return np.concatenate([[0], np.cumsum(~same)])


def _doubled_order(s: np.ndarray) -> np.ndarray:
    """Suffix order by sorting on prefixes of 1, 2, 4, ... symbols; suffixes that stand apart are left alone."""
    n, step = len(s), 1
    order = np.argsort(s, kind="stable")
    places, keys = np.arange(n), s[order].astype(np.int64)
    rank = np.empty(n, np.int64)
    while True:
        fresh = np.ones(len(places), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(fresh)
        rank[order[places]] = np.repeat(places[starts], np.diff(starts, append=len(places)))
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        places = places[tied]
        if not len(places):
            return order
        suffixes = order[places]
        after = suffixes + step
        keys = rank[suffixes] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        sort = np.argsort(keys, kind="stable")
        order[places], keys = suffixes[sort], keys[sort]
        step *= 2


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``s`` in order; the last symbol must be the only smallest one."""
    if len(s) < 3:
        return np.argsort(s, kind="stable")
    small = suffix_types(s)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    rough = induced_order(s, small, lms)
    is_lms = np.zeros(len(s), bool)
    is_lms[lms] = True
    ordered = rough[is_lms[rough]]
    names = _names(s, ordered, lms)
    if names[-1] < len(lms) - 1:  # equal substrings: what follows them decides
        reduced = np.empty(len(s), np.int64)
        reduced[ordered] = names
        reduced = reduced[lms]
        ordered = lms[suffix_array(reduced) if names[-1] < MOST_BUCKETS else _doubled_order(reduced)]
    return induced_order(s, small, ordered)


def shares_prefix(text: bytes, order: np.ndarray, width: int) -> np.ndarray:
    """For each suffix in ``order``: whether it starts with the same ``width`` bytes (at least 8) as the one before it.

    The comparison runs in text order, against each suffix's neighbour in the
    array (a permuted common-prefix array cut off at ``width``). Every suffix
    must have ``width`` bytes.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    words = np.ndarray(max(len(text) - 7, 0), "<u8", text, strides=(1,))
    for k in [*range(0, width - 7, 8), width - 8]:
        at = at[words[at + k] == words[before[at] + k]]
    same = np.zeros(len(text), bool)
    same[at] = True
    return same[order]
