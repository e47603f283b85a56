"""Hard negatives against a search of all rows for each window."""

import math

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm.hard_negatives import NegativeMiner

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank int"


def searched(rows, every=4):
    """(anchor, positive, rank, negative, scores), found window by window."""
    used = {}
    for i, v, l, *_ in rows:
        if None not in (i, v, l) and None not in v and all(map(math.isfinite, v)):
            used.setdefault(i, (l, [math.floor(256 * x) for x in v]))
    found = set()
    for a, (label, vector) in used.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(v, vector)) for i, (_, v) in used.items()}
        best = sorted((i for i in used if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in best if used[i][0] == label][:5]:
            inside = [n for n in best if used[n][0] != label and 30 * score[p] <= 100 * score[n] <= 90 * score[p]]
            found |= {(a, p, k, n, score[p], score[n]) for k, n in enumerate(inside[:10], 1)}
    return found


def test_windows_hold_what_a_search_of_all_rows_finds(spark):
    rng = np.random.default_rng(3)
    # Coarse components, so that many scores tie.
    rows = [(i, (rng.integers(-2, 4, 6) / 8).tolist(), int(rng.integers(3)), "x", None) for i in range(400)]
    rows += [rows[8]] * 3 + [rows[9]] * 3 + [
        (400, None, 1, "", 1), (404, [0.0] * 6, 1, "", 1), (408, [1.0, None, 1.0], 1, "", 1), (412, [float("nan")] * 6, 2, "", 1),
        (416, [1.0] * 6, None, "", 1), (None, [1.0] * 6, 1, "", 1), (420, [1.0, 0.5], 1, "", 1), (424, [], 2, "", 1),
        (428, [1.0] * 6, 7, "", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    expected = searched(rows)
    assert len(expected) > 2_000
    for miner in (NegativeMiner(), NegativeMiner(rows=50, anchors=20)):
        found = [tuple(r) for r in miner.mine(df, F.col("vec_id") % 4 == 0).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_tables_without_anchors(spark):
    df = spark.createDataFrame([(1, [1.0], 1, "", 1)], SCHEMA)
    assert NegativeMiner().mine(df, F.col("vec_id") % 4 == 0).count() == 0
    assert NegativeMiner().mine(df.limit(0), F.lit(True)).count() == 0
    assert NegativeMiner().mine(df, F.lit(True)).count() == 0
