"""Context-tree weighting over bytes.

Each byte is eight binary decisions.  A decision's context is the bits of its byte
so far and the 0, 1, ... ``depth`` bytes before.  Every context has a
Krichevsky-Trofimov estimate, and the estimates of all depths are mixed by how well
each explains the training text: a context's weighted probability is the mean of its
own block probability and the product of those of the contexts one byte longer.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np


def grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ``depth`` bytes before it, as one number.

    A text is preceded by zero bytes and followed by one, its end.  Returns the
    numbers, the byte itself lowest, and how many each text has.
    """
    pad = bytes(depth)
    joined = np.frombuffer(b"".join(pad + t + b"\0" for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes + depth) - sizes - depth
    found = np.zeros(len(joined), np.uint64)
    found[:] = joined
    for i in range(1, depth + 1):
        found[i:] |= joined[:-i].astype(np.uint64) << np.uint64(8 * i)
    inside = np.ones(len(joined), bool)
    for i in range(depth):
        inside[starts + i] = False
    return found[inside], sizes


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function, for x > 0."""
    shift = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3)
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _log_block(ones: np.ndarray, total: np.ndarray, at_once: int = 65_536) -> np.ndarray:
    """Log-probability that a Krichevsky-Trofimov estimate gives a block of bits."""
    found = np.empty(len(total))
    for i in range(0, len(total), at_once):
        n, one = total[i:i + at_once], ones[i:i + at_once]
        found[i:i + at_once] = (_log_gamma(one + 0.5) + _log_gamma(n - one + 0.5)
                                - _log_gamma(n + 1.0) - np.log(np.pi))
    return found


class ContextTree:
    """Contexts of ``depth`` down to ``least`` bytes, weighed by the counts of all grams of
    the training text that have them.

    ``longer`` gives, for each bit of a byte, contexts a byte longer than ``depth`` that
    another tree holds: their nodes here and their weighted block probabilities.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int, least: int = 0,
                 longer: list[tuple[np.ndarray, np.ndarray]] | None = None) -> None:
        self.depth, self.least = depth, least
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.int64)
        self.keys, self.before, self.own = {}, {}, {}
        for k in range(depth, least - 1, -1):
            self.keys[k], self.before[k] = keys, np.concatenate([[0], np.cumsum(counts)])
            if k > least:
                short = keys & np.uint64((1 << 8 * k) - 1)
                keys, place = np.unique(short, return_inverse=True)
                counts = np.bincount(place, counts).astype(np.int64)
        #: For each bit, the nodes of the shortest contexts and their weighted block probabilities.
        self.weighted = []
        for bit in range(8):
            found = longer[bit] if longer else None
            for k in range(depth, least - 1, -1):
                found = self._weigh(k, bit, found)
            self.weighted.append(found)

    def _weigh(self, k: int, bit: int, longer: tuple | None) -> tuple[np.ndarray, np.ndarray]:
        """Weighted block probabilities of a bit in the contexts of k bytes.

        Keeps each context's own share in them, unless it is among the longest.
        """
        keys, before = self.keys[k], self.before[k]
        nodes = keys >> np.uint64(8 - bit)
        first = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]])) if len(keys) else np.empty(0, int)
        nodes = nodes[first]
        total = np.diff(np.append(before[first], before[-1]))
        upper = np.searchsorted(keys, (nodes << np.uint64(8 - bit)) | np.uint64(1 << (7 - bit)))
        ones = total - (before[upper] - before[first])
        block = _log_block(ones, total)
        if longer is not None:
            child, weighted = longer
            parent = np.searchsorted(nodes, parent_nodes(child, k, bit))
            split = np.bincount(parent, weighted, len(nodes))
            self.own[k, bit] = nodes, 1 / (1 + np.exp(np.clip(split - block, -700, 700)))
            block = np.logaddexp(block, split) - np.log(2)
        return nodes, block

    def chances(self, wanted: np.ndarray, longer: np.ndarray | None = None) -> np.ndarray:
        """The chance that each bit of the grams' last byte is 1, a row per bit.

        ``longer`` has the chances by longer contexts, if another tree holds them.  A
        context never seen leaves the word to the longest one that was; where none was,
        the chance is NaN.
        """
        found = np.full((8, len(wanted)), np.nan) if longer is None else longer.copy()
        for bit in range(8):
            for k in range(self.depth, self.least - 1, -1):
                keys, before = self.keys[k], self.before[k]
                node = (wanted & np.uint64((1 << 8 * (k + 1)) - 1)) >> np.uint64(8 - bit)
                low = node << np.uint64(8 - bit)
                a, b, c = (before[np.searchsorted(keys, low + np.uint64(x))]
                           for x in (0, 1 << (7 - bit), 1 << (8 - bit)))
                here = (c - b + 0.5) / (c - a + 1)
                if (k, bit) in self.own:
                    nodes, own = self.own[k, bit]
                    share = own[np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)] if len(nodes) else 1.0
                    here = np.where(np.isnan(found[bit]), here, share * here + (1 - share) * found[bit])
                found[bit] = np.where(c > a, here, np.nan)
        return found


def parent_nodes(nodes: np.ndarray, k: int, bit: int) -> np.ndarray:
    """The nodes of the contexts of k bytes that longer contexts' ``nodes`` end with."""
    return nodes & np.uint64((1 << (8 * k + bit)) - 1)


def log10_of_bytes(wanted: np.ndarray, *trees: ContextTree, at_once: int = 65_536) -> np.ndarray:
    """log10 probability of each gram's last byte by ``trees``, that of the longest contexts first."""
    total = np.zeros(len(wanted))
    for i in range(0, len(wanted), at_once):
        part, chance = wanted[i:i + at_once], None
        for tree in trees:
            chance = tree.chances(part, chance)
        chance = np.where(np.isnan(chance), 0.5, chance)
        for bit in range(8):
            one = (part >> np.uint64(7 - bit)) & np.uint64(1) == 1
            total[i:i + at_once] += np.log10(np.where(one, chance[bit], 1 - chance[bit]))
    return total


class ScoreTable:
    """Scores by number, found by a hash and one comparison."""

    def __init__(self, numbers: np.ndarray, scores: np.ndarray) -> None:
        self.numbers, self.scores = numbers, scores

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = np.zeros(1 << (64 - int(self._shift)), np.int32)
        slots[self._slot(self.numbers)] = np.arange(len(self.numbers))
        return slots

    @property
    def _shift(self) -> np.uint64:
        return np.uint64(64 - max(1, int(4 * len(self.numbers)).bit_length()))

    def _slot(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers * np.uint64(0x9E3779B97F4A7C15)) >> self._shift

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of ``wanted``, 0 for those without, and which have one."""
        if not len(self.numbers):
            return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
        at = self._slots[self._slot(wanted)]
        found = self.numbers[at] == wanted
        # Some numbers share their slot with another.
        missed = np.flatnonzero(~found)
        if len(missed):
            rest, place = np.unique(wanted[missed], return_inverse=True)
            near = np.minimum(np.searchsorted(self.numbers, rest), len(self.numbers) - 1)
            at[missed], found[missed] = near[place], (self.numbers[near] == rest)[place]
        return np.where(found, self.scores[at], 0).astype(float), found
