"""Deep-shallow sorting of equally long pieces of text."""

from __future__ import annotations

import numpy as np


def leading_words(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes from each place as rows of big-endian 64-bit numbers.

    ``length`` is 8 or more; the last number may overlap the one before it.
    """
    every = np.ndarray(max(0, len(text) - 7), ">u8", np.ascontiguousarray(text), strides=(1,))
    offsets = [*range(0, length - 7, 8)]
    if offsets[-1] + 8 < length:
        offsets.append(length - 8)
    return np.stack([every[at + o].astype(np.uint64) for o in offsets])


def deep_shallow_order(words: np.ndarray, shallow: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings, given as columns of 64-bit numbers.

    The first ``shallow`` numbers are sorted one after the other, each only within
    groups that tie so far (multikey quicksort over eight bytes at a time).  What
    still ties has a long common prefix and goes into blind tries.  Returns the
    order and, in it, the number of each string's class of equals.
    """
    order = np.arange(words.shape[1])
    group = np.zeros(len(order), np.int64)
    for word in words[:shallow]:
        tied = _tied(group)
        if not len(tied):
            return order, group
        part = order[tied]
        turn = np.lexsort((word[part], group[tied]))
        order[tied] = part[turn]
        group = _regrouped(group, (word[order],))
    return _blind_tries(words[shallow:], order, group)


def _tied(group: np.ndarray) -> np.ndarray:
    """Places whose neighbour is in the same group."""
    same = np.zeros(len(group) + 1, bool)
    same[1:-1] = group[1:] == group[:-1]
    return np.flatnonzero(same[1:] | same[:-1])


def _regrouped(group: np.ndarray, keys: tuple[np.ndarray, ...]) -> np.ndarray:
    if not len(group):
        return group
    new = group[1:] != group[:-1]
    for k in keys:
        new |= k[1:] != k[:-1]
    return np.concatenate([[0], np.cumsum(new)])


def _blind_tries(words: np.ndarray, order: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order groups that tie by tries that only look where strings part.

    In each turn the first string of every open group becomes a path of its trie.
    The others leave the path at the first bit where they differ; those that leave
    at the same bit form a branch, which is a group of the next turn.
    """
    active = _tied(group)
    while len(active) and len(words):
        first = np.flatnonzero(np.concatenate([[True], group[active][1:] != group[active][:-1]]))
        path = np.repeat(order[active][first], np.diff(np.append(first, len(active))))
        part = order[active]
        leaves = np.full(len(active), 64 * len(words), np.int64)
        above = np.zeros(len(active), bool)
        for k in range(len(words) - 1, -1, -1):
            mine, its = words[k][part], words[k][path]
            apart = mine != its
            leaves[apart] = 64 * k + 63 - _top_bit((mine ^ its)[apart])
            above[apart] = mine[apart] > its[apart]
        # Before the path, early branches come first; behind it, late ones.
        side = np.where(above, 64 * len(words) + 1 - leaves, leaves - 64 * len(words) - 1)
        side[leaves == 64 * len(words)] = 0
        turn = np.lexsort((side, group[active]))
        order[active] = part[turn]
        branch = np.zeros(len(order), np.int64)
        branch[active] = side[turn]
        group = _regrouped(group, (branch,))
        open_ = np.zeros(len(order), bool)
        open_[_tied(group)] = True
        active = np.flatnonzero(open_ & (branch != 0))
    return order, group


def _top_bit(x: np.ndarray) -> np.ndarray:
    """Number of the highest set bit of each (positive) number."""
    found = np.zeros(len(x), np.int64)
    for step in (32, 16, 8, 4, 2, 1):
        high = x >> np.uint64(step) != 0
        found += step * high
        x = np.where(high, x >> np.uint64(step), x)
    return found
