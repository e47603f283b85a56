"""Runs of words that repeat with a period, such as a line pasted many times over.

A run of period q that starts at word i shows in the text's suffixes: those from i and
from i + q share a long prefix, and no suffix from between does.  So the suffixes are
sorted, and classes of suffixes are united by decreasing length of the prefix that they
share (LCP), as Kruskal's algorithm unites trees.  Each class keeps its positions in
order.  Where two positions become neighbours in a class at a distance within the
current LCP, they seed a run, and the LCP tells where it ends.

Many documents are handled as one array; their suffixes stay apart.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.llm.tables import with_texts_read

#: The fewest words of a run.  Its suffixes share half of them, so shorter prefixes need no classes.
LEAST = 12


def word_numbers(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers, equal for equal words, and the number of each one's text."""
    known: defaultdict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    sizes = [len(w) for w in texts]
    words = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, sum(sizes))
    return words, np.repeat(np.arange(len(texts)), sizes)


def may_have_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The texts in which some ``LEAST`` / 2 words occur twice; no other can hold a run."""
    n = LEAST // 2
    if len(words) < n:
        return np.empty(0, np.int64)
    mixed = text[n - 1:].astype(np.uint64)
    for k in range(n):
        mixed = (mixed ^ words[k:len(words) - n + 1 + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    inside = np.flatnonzero(text[n - 1:] == text[:len(text) - n + 1])
    order = inside[np.argsort(mixed[inside])]
    again = mixed[order][1:] == mixed[order][:-1]
    return np.unique(text[order[1:][again]])


def suffix_order(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes text by text in sorted order, and the words each shares with the one before.

    Sorted by one word, then by two, four and so on; only ties are sorted again.
    """
    size = len(words)
    order = np.lexsort((words, text))
    new = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    start = np.concatenate([[True], new])
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(start, np.arange(size), 0))
    end = np.searchsorted(text, text, "right")
    levels, step = [rank.astype(np.int32)], 1
    while True:
        tied = np.flatnonzero(~start | ~np.append(start[1:], True))
        if not len(tied):
            break
        part = order[tied]
        onward = part + step
        following = np.where(onward < end[part], rank[np.minimum(onward, size - 1)], -1)
        turn = np.lexsort((following, rank[part]))
        order[tied], following, held = part[turn], following[turn], rank[part[turn]]
        start[tied] = np.concatenate([[True], (following[1:] != following[:-1]) | (held[1:] != held[:-1])])
        places = np.maximum.accumulate(np.where(start, np.arange(size), 0))
        rank[order[tied]] = places[tied]
        levels.append(rank.astype(np.int32))
        step *= 2
    # What two suffixes share is read off the levels, from the longest steps down.
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(size, np.int64)
    open_ = np.flatnonzero(text[a] == text[b])
    a, b, ends = a[open_], b[open_], end[a[open_]]
    found = np.zeros(len(open_), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        both = np.maximum(a, b) < ends
        same = both & (levels[level][np.minimum(a, size - 1)] == levels[level][np.minimum(b, size - 1)])
        a, b, found = a + (same << level), b + (same << level), found + (same << level)
    shared[open_ + 1] = found
    return order, shared


def seeds(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Rows (first, second, LCP) of positions that became neighbours within their LCP."""
    edges = np.flatnonzero(shared >= LEAST // 2)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    above: dict[int, int] = {}
    positions: dict[int, list[int]] = {}
    found = []

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    for one, other, lcp in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist()):
        one, other = top(one), top(other)
        large, small = positions.get(one) or [one], positions.get(other) or [other]
        if len(large) < len(small):
            one, other, large, small = other, one, small, large
        for x in small:
            at = bisect_left(large, x)
            if at and x - large[at - 1] <= lcp:
                found.append((large[at - 1], x, lcp))
            if at < len(large) and large[at] - x <= lcp:
                found.append((x, large[at], lcp))
        if len(small) < 4:
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
        above[other] = one
        positions.pop(other, None)
        positions[one] = large
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, ascending by start, then period.

    A run has at least ``LEAST`` words and twice its smallest period, and no
    neighbouring word of its text goes on with the period.
    """
    if not len(words):
        return np.empty((0, 3), np.int64)
    first, second, lcp = seeds(*suffix_order(words, text)).T
    period = second - first
    before = np.maximum(first - 1, 0)
    begins = (first == 0) | (text[before] != text[first]) | (words[before] != words[np.maximum(second - 1, 0)])
    keep = begins & (period + lcp >= LEAST)
    runs = np.stack([first, first * 0 + lcp + period, period], axis=1)[keep]
    # Neighbours parted by a later position of the same LCP have a multiple of the period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.concatenate([[False], (runs[1:, :2] == runs[:-1, :2]).all(axis=1)]) if len(runs) else np.empty(0, bool)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repetitions(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Which words stay when of each run only the first period does."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _read(texts: list[str | None], words_at_once: int = 400_000) -> list[list]:
    """The columns of ``with_runs``, a few texts at a time."""
    rows, held, size = [], [], 0
    for text in texts:
        held.append((text or "").encode().split())
        size += len(held[-1])
        if size >= words_at_once:
            rows += _described(held)
            held, size = [], 0
    return list(zip(*rows, *_described(held))) or [[]] * 6


def _described(texts: list[list[bytes]]) -> list[tuple]:
    words, text = word_numbers(texts)
    chosen = may_have_runs(words, text)
    inside = np.isin(text, chosen)
    words, text = words[inside], text[inside]
    runs = find_runs(words, text)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    cuts = np.searchsorted(runs[:, 0], first)
    rows = []
    for i, kept in enumerate(texts):
        its = runs[cuts[i]:cuts[i + 1]] - (first[i], 0, 0)
        longest = [None] * 3
        if len(its):
            longest = its[np.lexsort((its[:, 2], its[:, 0], -its[:, 1]))[0]].tolist()
            stay = without_repetitions(its, len(kept))
            kept = [kept[k] for k in np.flatnonzero(stay).tolist()]
        rows.append((list(map(tuple, its.tolist())), len(its), *longest, b" ".join(kept).decode()))
    return rows


def with_runs(documents: DataFrame) -> DataFrame:
    """Add to ``documents`` (text, ...) the runs of each text and what is left without them.

    Words are runs without ASCII white space; a NULL text has none.  ``run_start``,
    ``run_length`` and ``run_period`` are those of the longest of ``runs`` (of equal ones
    the first, then that of the smallest period), NULL without runs.  ``collapsed`` is
    the text's words, joined by single spaces, without what runs repeat.  A column that
    already has one of these names is replaced.
    """
    added = ("runs array<struct<start:long,length:long,period:long>>, n_runs long, run_start long, run_length long, "
             "run_period long, collapsed string")
    names = StructType.fromDDL(added).names
    return with_texts_read(documents.drop(*names), "text", added, _read)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its runs counted, the longest one, and digests of the
    list of runs and of the text without repetitions."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return with_runs(documents.select("doc_id", "text")).select(
        "doc_id", "n_runs", F.col("run_start").alias("start"), F.col("run_length").alias("length"),
        F.col("run_period").alias("period"),
        F.floor(1000 * F.col("run_length") / F.col("run_period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
