"""Language scores against plain counts and a context tree built node by node."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm.context_tree import ContextTree, log10_of_bytes
from shoplake.llm.lm_scoring import score_texts

DOCS = "doc_id long, text string"


class PlainTree:
    """Context-tree weighting as it is defined: one node per context and bits so far."""

    def __init__(self, texts, depth):
        self.depth, self.seen, self.longer = depth, defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, bits in self.steps(text):
                for k in range(depth + 1):
                    self.seen[context[depth - k:], bits[:-1]][int(bits[-1])] += 1
                    if k < depth:
                        self.longer[context[depth - k:], bits[:-1]].add(context[depth - k - 1:])
        self.known = {}

    def steps(self, text):
        raw = bytes(self.depth) + text + b"\0"
        for i in range(self.depth, len(raw)):
            for bit in range(8):
                yield raw[i - self.depth:i], format(raw[i], "08b")[:bit + 1]

    def weighted(self, context, before):
        """Log of the block probability, and the share of the context's own estimate in it."""
        if (context, before) not in self.known:
            zeros, ones = self.seen[context, before]
            own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
            found = own, 1.0
            if len(context) < self.depth:
                split = sum(self.weighted(c, before)[0] for c in self.longer[context, before])
                found = np.logaddexp(own, split) - math.log(2), 1 / (1 + math.exp(min(700, split - own)))
            self.known[context, before] = found
        return self.known[context, before]

    def score(self, text):
        total = 0
        for context, bits in self.steps(text):
            chance = None
            for k in range(self.depth, -1, -1):
                here = context[self.depth - k:], bits[:-1]
                if here in self.seen:
                    zeros, ones = self.seen[here]
                    own, share = (ones + 0.5) / (zeros + ones + 1), self.weighted(*here)[1]
                    chance = own if chance is None else share * own + (1 - share) * chance
            chance = 0.5 if chance is None else chance
            total += math.log10(chance if bits[-1] == "1" else 1 - chance)
        return total


def test_scores_equal_plain_counts_and_a_plain_tree(spark):
    rows = [(i, " ".join(random.Random(i).choices(["The", "cat", "sat", "on", f"mat{i}"], k=i))) for i in range(40)]
    rows += [(40, None), (41, ""), (42, "\x0bnew the\x0c"), (42, "é" * 30), (43, "z" * 3_000)]
    words = [[*re.findall(r"[^ \t-\r]+", (t or "").lower()), None] for _, t in rows]
    raw = [(t or "").lower().encode() for _, t in rows]
    learnt = [i % 3 != 0 for i, _ in rows]
    count = Counter(w for ws, use in zip(words, learnt) if use for w in ws)
    total, room = sum(count.values()), sum(count.values()) + 0.5 * (len(count) + 1)
    tree = PlainTree([t for t, use in zip(raw, learnt) if use], 3)
    expected = sorted((i, len(ws), sum(count[w] > 0 for w in ws), total, sum(math.log10((count[w] + 0.5) / room) for w in ws),
                       tree.score(t)) for (i, _), ws, t in zip(rows, words, raw))
    docs = spark.createDataFrame([(*r, True) for r in rows], DOCS + ", training boolean")
    # The scores don't depend on what tasks hold and what meets in a join.
    for common in ({}, {"common_words": 3, "common_grams": 40}, {"common_words": 0, "common_grams": 0}):
        got = sorted(map(tuple, score_texts(docs, F.col("doc_id") % 3 != 0, 3, **common).collect()))
        assert [r[:4] for r in got] == [r[:4] for r in expected]
        assert np.allclose([r[4:] for r in got], [r[4:] for r in expected], rtol=1e-5)


def test_tables_without_rows_or_training_texts(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, None)], DOCS)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    got = {r.doc_id: r for r in score_texts(docs, F.lit(None).cast("boolean")).collect()}
    assert got[1].n_known == 0 and got[1].score == pytest.approx(24 * math.log10(0.5), rel=1e-5)


def test_the_chances_of_all_bytes_add_up():
    rng = np.random.default_rng(0)
    keys, n = np.unique(rng.integers(97, 101, (2_000, 3)) @ [65_536, 256, 1], return_counts=True)
    tree = ContextTree(keys.astype(np.uint64), n, 2)
    for context in (b"ab", b"zz", b"\0a"):
        every = np.array([context[0] << 16 | context[1] << 8 | b for b in range(256)], np.uint64)
        assert abs((10 ** log10_of_bytes(every, tree)).sum() - 1) < 1e-5
