"""Suffix arrays by induced sorting, one bucket of first letters at a time.

The order of all suffixes follows from that of the leftmost-smaller ones: those smaller
than their right neighbour whose left neighbour is larger. Each bucket places the suffixes
before its own in whole columns, so the work is linear and stays in numpy.
"""

from __future__ import annotations

import numpy as np


def _spread(items: list[list[np.ndarray]], found: np.ndarray, letters: np.ndarray) -> None:
    """Append suffixes to the lists of their first letters, in order."""
    order = np.argsort(letters, kind="stable")
    found, letters = found[order], letters[order]
    cuts = np.flatnonzero(np.diff(letters)) + 1
    for start, part in zip([0, *cuts.tolist()], np.split(found, cuts)):
        if len(part):
            items[letters[start]].append(part)


def _walk(text: np.ndarray, smaller: np.ndarray, seeds: list[np.ndarray], wanted: bool) -> list[np.ndarray]:
    """One sweep over the buckets that places all suffixes whose ``smaller`` flag is ``wanted``.

    ``seeds`` has, by bucket, what is placed already, in the order of the sweep.
    """
    lists: list[list[np.ndarray]] = [[] for _ in seeds]
    placed = []

    def before(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = suffixes[suffixes > 0] - 1
        left = left[smaller[left] == wanted]
        return left, text[left]

    letters = range(len(seeds))
    for letter in reversed(letters) if wanted else letters:
        wave = np.concatenate(lists[letter]) if lists[letter] else seeds[0][:0]
        own = [wave]
        while len(wave):
            left, first = before(wave)
            same = first == letter
            wave = left[same]
            own.append(wave)
            _spread(lists, left[~same], first[~same])
        placed.append(np.concatenate(own))
        _spread(lists, *before(seeds[letter]))
    return placed[::-1] if wanted else placed


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order."""
    by_letter = leftmost[np.argsort(text[leftmost], kind="stable")]
    sizes = np.bincount(text[leftmost], minlength=int(text.max()) + 1)
    larger = _walk(text, smaller, np.split(by_letter, np.cumsum(sizes)[:-1]), False)
    final = _walk(text, smaller, [part[::-1] for part in larger], True)
    end = [leftmost[:0]] * len(larger)
    end[0] = np.array([len(text) - 1])
    return np.concatenate([part for a, b, c in zip(end, larger, final) for part in (a, b, c[::-1])])


def _names(text: np.ndarray, ordered: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number the leftmost-smaller substrings in their order; equal ones share a number."""
    a, b = ordered[:-1], ordered[1:]
    open_pairs = np.flatnonzero(lengths[a] == lengths[b])
    equal = np.zeros(len(a), bool)
    step = 0
    while len(open_pairs):
        i, j = a[open_pairs], b[open_pairs]
        alike = text[i + step] == text[j + step]
        done = alike & (lengths[i] == step)
        equal[open_pairs[done]] = True
        open_pairs = open_pairs[alike & ~done]
        step += 1
    return np.concatenate([[0], np.cumsum(~equal)])


def _sort_names(names: np.ndarray) -> np.ndarray:
    """The suffixes of a sequence of numbers in order.

    Pairs of ranks give ranks over twice the distance; only suffixes that still share a rank
    are sorted again.
    """
    order = np.argsort(names, kind="stable")
    starts = np.flatnonzero(np.diff(names[order], prepend=-1))
    group = np.repeat(starts, np.diff(starts, append=len(order)))
    rank = np.empty(len(names) + 1, np.int64)
    rank[order], rank[-1] = group, -1
    reach = 1
    while True:
        tied = np.zeros(len(order), bool)
        tied[:-1] = group[1:] == group[:-1]
        tied[1:] |= tied[:-1].copy()
        at = np.flatnonzero(tied)
        if not len(at):
            return order
        suffixes = order[at]
        ahead = rank[np.minimum(suffixes + reach, len(names))]
        by = np.lexsort((ahead, group[at]))
        suffixes, ahead, old = suffixes[by], ahead[by], group[at][by]
        new = np.concatenate([[True], (old[1:] != old[:-1]) | (ahead[1:] != ahead[:-1])])
        order[at] = suffixes
        group[at] = np.maximum.accumulate(np.where(new, at, 0))
        rank[suffixes] = group[at]
        reach *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix of ``text``, in order.

    ``text`` has small whole numbers from 1, and a single 0 at its end.
    """
    differs = np.flatnonzero(text[:-1] != text[1:])
    following = np.repeat(differs, np.diff(differs, prepend=-1))
    smaller = np.append(text[following] < text[following + 1], True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        lengths = np.zeros(len(text), np.int64)
        lengths[leftmost[:-1]] = np.diff(leftmost)
        rough = _induce(text, smaller, leftmost)
        chosen = np.zeros(len(text), bool)
        chosen[leftmost] = True
        ordered = rough[chosen[rough]]
        number = np.empty(len(text), np.int64)
        number[ordered] = _names(text, ordered, lengths)
        leftmost = leftmost[_sort_names(number[leftmost])]
    return _induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray, fresh: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes that share at least ``least`` letters with the one before them in order.

    Returns both suffixes and the length they share, for every suffix whose left neighbour
    doesn't extend the match. For others the length is one less than at their left
    neighbour, so the stretches returned cover theirs. Suffixes flagged ``fresh`` are always
    returned.
    """
    earlier = np.full(len(text), -1, np.int64)
    earlier[order[1:]] = order[:-1]
    at = np.flatnonzero(earlier >= 0)
    other = earlier[at]
    keep = fresh[at] | (other == 0) | (at == 0) | (text[at - 1] != text[other - 1])
    at, other = at[keep], other[keep]
    for probe in (0, least - 1, least // 2, least // 4, 3 * least // 4):
        near = np.maximum(at, other) + probe < len(text)
        at, other = at[near], other[near]
        alike = text[at + probe] == text[other + probe]
        at, other = at[alike], other[alike]
    shared = np.zeros(len(at), np.int64)
    live = np.arange(len(at))
    while len(live):
        # The 0 at the end differs from all others, so no match runs past it.
        live = live[text[at[live] + shared[live]] == text[other[live] + shared[live]]]
        shared[live] += 1
    long = shared >= least
    return at[long], other[long], shared[long]
