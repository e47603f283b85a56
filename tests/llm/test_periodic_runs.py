"""Runs of repeated words against a search of every start and period."""

import hashlib
import random

from shoplake.llm.periodic_runs import run_report, with_runs


def searched(words):
    """(start, length, period) of all runs, by trying each period along the text."""
    n, best = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        for i in range(q, n + 1):
            if i == n or words[i] != words[i - q]:
                if i - start >= max(12, 2 * q):
                    # A multiple of the period gives the same stretch again.
                    best.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, l, q) for (s, l), q in best.items()), key=lambda r: (r[0], r[2]))


def expected(text):
    words = (text or "").split()
    runs = searched(words)
    dropped = {i for s, l, q in runs for i in range(s + q, s + l)}
    longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (len(runs), *longest, longest[0] is not None and 1000 * longest[1] // longest[2] or None,
            digest("".join(f"{s},{l},{q}\n" for s, l, q in runs)),
            digest(" ".join(w for i, w in enumerate(words) if i not in dropped)))


def texts():
    rng = random.Random(11)
    made = [None, "", "  \n ", "x", "a " * 11, "a " * 12, "a\tb\n" * 6, "a b " * 5 + "a"]
    for _ in range(400):
        letters = rng.choice(["ab", "abc", "abcdefghij"])
        words = rng.choices(letters, k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            part = rng.choices(letters, k=rng.randint(1, 9))
            words += part * rng.randint(1, 6) + part[:rng.randint(0, len(part))]
            if rng.random() < 0.3:
                words += words[-rng.randint(1, 30):]
        made.append(" ".join(words))
    return made


def test_runs_equal_a_search_of_every_period(spark):
    made = texts()
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in run_report(df).collect()}
    assert found == {i: expected(t) for i, t in enumerate(made)}
    assert sum(n for n, *_ in found.values()) > 300


def test_long_texts_and_other_columns(spark):
    pasted = " ".join(f"w{i % 40_000}" for i in range(100_000))
    df = spark.createDataFrame([(1, pasted, "kept"), (1, pasted, "kept"), (None, "word " * 300_000, None)],
                               "doc_id long, text string, runs string")
    found = with_runs(df.withColumnRenamed("runs", "source"))
    assert found.columns[:3] == ["doc_id", "text", "source"]
    rows = sorted(found.collect(), key=lambda r: r.run_length)
    assert [[tuple(x) for x in r.runs] for r in rows] == [[(0, 100_000, 40_000)]] * 2 + [[(0, 300_000, 1)]]
    assert len(rows[0].collapsed.split()) == 40_000 and rows[2].collapsed == "word"
    # A column of the same name gives way.
    assert with_runs(df.limit(1)).columns == ["doc_id", "text", *found.columns[3:]]
    assert run_report(df.limit(0)).count() == 0
