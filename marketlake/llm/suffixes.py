"""Suffix arrays by induced sorting, with whole buckets handled at once.

A suffix is small (S) if it sorts before the one behind it, else large (L). The leftmost small ones of each
stretch (LMS) are sorted first, by naming the substrings between them and sorting the shorter string of
names. The order of all other suffixes then follows from theirs in two linear passes.
"""

from __future__ import annotations

import numpy as np


def _types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is small; the last one, which stands before an unseen end, is large."""
    n = len(text)
    rises = np.zeros(n, bool)
    rises[:-1] = text[:-1] < text[1:]
    differs = np.ones(n, bool)
    differs[:-1] = text[:-1] != text[1:]
    # Within a run of one character all suffixes have the type of the run's last one.
    at = np.where(differs, np.arange(n), n)
    return rises[np.minimum.accumulate(at[::-1])[::-1]]


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order (or their substrings in order, given any)."""
    size = int(text.max()) + 1
    buckets = np.split(seeds, np.searchsorted(text[seeds], np.arange(1, size)))  # seeds are sorted by character
    large: list[list[np.ndarray]] = [[] for _ in range(size)]

    def hand_on(wave: np.ndarray, want_small: bool, to: list[list[np.ndarray]], char: int) -> np.ndarray:
        """Deals the suffixes before those of a wave to their buckets; returns those that stay in this one."""
        before = wave[wave > 0] - 1
        before = before[small[before] == want_small]
        chars = text[before]
        here = before[chars == char]
        before, chars = before[chars != char], chars[chars != char]
        if len(before):
            order = np.argsort(chars, kind="stable")
            before, chars = before[order], chars[order]
            cuts = np.flatnonzero(chars[1:] != chars[:-1]) + 1
            for c, part in zip(chars[np.r_[0, cuts]].tolist(), np.split(before, cuts)):
                to[c].append(part)
        return here

    last = len(text) - 1  # comes first among the large suffixes of its character: nothing follows it
    large[int(text[last])].append(np.array([last]))
    for char in range(size):
        done = []
        waves = large[char]
        while waves:
            wave = np.concatenate(waves)
            done.append(wave)
            here = hand_on(wave, False, large, char)
            waves = [here] if len(here) else []
        hand_on(buckets[char], False, large, char)
        large[char] = done
    tiny: list[list[np.ndarray]] = [[] for _ in range(size)]
    found: list[np.ndarray] = []
    for char in range(size - 1, -1, -1):  # from the end, so everything is held in reverse order
        waves, done = tiny[char], []
        while waves:
            wave = np.concatenate(waves)
            done.append(wave)
            here = hand_on(wave, True, tiny, char)
            waves = [here] if len(here) else []
        if large[char]:
            own = np.concatenate(large[char])[::-1]
            hand_on(own, True, tiny, char)
            done.append(own)
        found += done
    return np.concatenate(found)[::-1]


def _sort_names(names: np.ndarray) -> np.ndarray:
    """The suffixes of the string of names in order, by ranks that cover twice as many names each time."""
    rank, step, n = names.astype(np.int64), 1, len(names)
    while True:
        behind = np.zeros(n, np.int64)
        behind[:-step] = rank[step:] + 1 if step < n else 0
        both = rank * (n + 1) + behind
        order = np.argsort(both, kind="stable")
        ordered = both[order]
        fresh = np.empty(n, np.int64)
        fresh[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        rank, step = fresh, 2 * step
        if rank.max() == n - 1 or step >= n:
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of an array of small non-negative numbers, in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text))
    small = _types(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(seeds) > 1:
        order = _induce(text, small, seeds[np.argsort(text[seeds], kind="stable")])
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        order = order[is_seed[order]]
        # Neighbours get one name if their substrings, up to the next LMS suffix, are equal.
        ends = np.full(len(text), len(text) - 1)
        ends[seeds[:-1]] = seeds[1:]
        lengths = ends[order] - order + 1
        alike = lengths[1:] == lengths[:-1]
        alike &= (order[1:] != seeds[-1]) & (order[:-1] != seeds[-1])  # the last one meets the end
        a, b, left = order[:-1], order[1:], np.flatnonzero(alike)
        for i in range(int(lengths.max())):
            left = left[lengths[left] > i]
            if not len(left):
                break
            differ = text[a[left] + i] != text[b[left] + i]
            alike[left[differ]] = False
            left = left[~differ]
        names = np.empty(len(text), np.int64)
        names[order] = np.cumsum(np.r_[0, ~alike])
        seeds = seeds[_sort_names(names[seeds])]
    return _induce(text, small, seeds)


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares ``length`` characters with the one before it in ``order``."""
    same = np.zeros(len(order), bool)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    for at in range(1, len(order), 4096):
        one, other = order[at : at + 4096], order[at - 1 : at + 4095][: len(order[at : at + 4096])]
        fits = np.flatnonzero((one < len(windows)) & (other < len(windows)))
        # Most differ early, so a short look saves the long one.
        fits = fits[(text[one[fits] + length - 1] == text[other[fits] + length - 1])]
        same[at + fits] = (windows[one[fits]] == windows[other[fits]]).all(axis=1)
    return same
