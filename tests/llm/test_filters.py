"""Toxicity, benchmark passages and near duplicates on small made-up texts."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.decontamination import PassageAutomaton, StoredAutomata, benchmark_hits, without_passages
from shoplake.llm.near_duplicates import MinHasher, WordHashes, near_duplicate_components, without_near_duplicates
from shoplake.llm.toxicity import ToxicityModel, fit, score, sentences, without_toxic

DOCS = "doc_id long, text string"


def test_toxicity_learns_from_document_labels_and_finds_the_sentence(spark):
    # Made-up insults among made-up words.
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(60)]
    rows, labels = [], []
    for i in range(400):
        sentences = [" ".join(rng.choices(plain, k=6)) + "." for _ in range(rng.randint(1, 8))]
        if i % 4 == 0:
            sentences[rng.randrange(len(sentences))] = f"you {rng.choice(['blorgface', 'snarkwit'])} there."
        rows.append((i, " ".join(sentences)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit(docs.where("doc_id < 300"), marks.where("doc_id < 300"))
    found = {r.doc_id: r for r in score(docs.where("doc_id >= 300"), model).collect()}
    assert all(r.predicted == (i % 4 == 0) for i, r in found.items())
    text = dict(rows)[300]
    spans = [text[s.start:s.end] for s in found[300].offending]
    assert len(spans) == 1 and ("blorgface" in spans[0] or "snarkwit" in spans[0])

    odd = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "you blorgface", None), (2, "", "y")],
                                "doc_id long, text string, score string")
    kept = without_toxic(odd, marks.limit(0)).collect()
    assert sorted(kept, key=str) == sorted(odd.collect(), key=str)
    assert score(odd, model).where("predicted = 1").count() == 1
    assert without_toxic(docs, marks).count() == 300


def test_toxicity_filter_reads_long_texts_in_small_portions():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(8)), "text": ["word " * 200_000] * 8})
    parts = list(ToxicityModel({}, -40.0, -40.0).accepted(iter([batch])))
    assert [i for p in parts for i in p["doc_id"].to_pylist()] == list(range(8))
    assert all(p.nbytes <= 1 << 21 for p in parts)


def test_sentences_of_long_blank_texts():
    # Takes hours unless blank stretches are passed over once.
    text = " " * 1_000_000 + "one. \n\t! two ?!\x0b." + "\t" * 1_000_000
    assert [m[0].strip() for m in sentences(text)] == ["one", "two"]


def test_automaton_finds_what_a_window_search_finds():
    rng = random.Random(7)
    for _ in range(500):
        window, letters = rng.choice((2, 3, 4)), [b"a", b"b", b"c"]
        items = [(i, rng.choices(letters, k=rng.randint(0, 7))) for i in range(3)]
        words = rng.choices([*letters, b"x"], k=12)
        hit, found = set(), set()
        for item, its in items:
            n = min(window, len(its))
            for a in range(len(its) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == its[a:a + n]:
                        hit |= set(range(b, b + n))
                        found.add(item)
        runs, got = PassageAutomaton(items, window).hits(words)
        assert {i for a, b in runs for i in range(a, b)} == hit and got == found


def test_passages_are_cut_and_odd_rows_pass(spark):
    bench = spark.createDataFrame([(1, "One two three four"), (2, None), (3, "short"), (4, "?!")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Before one TWO, three after it all goes on", 42, "a"), (2, "nothing here", 12, None), (3, None, None, "c"),
        (4, "short", 5, "d"), (5, "", 0, "e")], "doc_id long, text string, n_chars long, hits string")
    found = {r.doc_id: r for r in benchmark_hits(docs, bench, 3).collect()}
    assert (found[1].hits, found[1].items, found[4].items, found[3].n_words) == ([1, 2, 3], [1], [3], 0)
    left = {r.doc_id: r for r in without_passages(docs, bench, 3).collect()}
    assert left.keys() == {1, 2, 3, 5}
    assert left[1].text == "Before  after it all goes on" and left[1].n_chars == len(left[1].text)
    assert without_passages(docs.limit(0), bench, 3).count() == 0
    # Parts of a benchmark find what the whole does, and an empty one nothing.
    parts = StoredAutomata(bench, 3, max_words=2)
    assert len(parts.names) > 1
    marked = {r.doc_id: (r.found, r.its) for r in parts.mark(docs, "found", "its").collect()}
    assert marked == {i: (r.hits, r.items) for i, r in found.items()}
    assert without_passages(docs, bench.limit(0), 3).count() == 5


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 120)}}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(60)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(60)] = f"w{rng.randrange(900)}"
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "One", "one", "a b", texts[0].upper()]
    hasher, known = MinHasher(words=4), WordHashes()
    sets = [hasher.shingles(t, known) for t in texts]
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if hasher.alike(a, b):
                    low[i] = low[j] = min(low[i], low[j])
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: r for r in near_duplicate_components(docs, hasher).collect()}
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(low))
    assert all(r.n_shingles == len(sets[i]) for i, r in got.items())
    kept = without_near_duplicates(docs.withColumn("node", F.lit("mine")), hasher)
    assert {r.doc_id for r in kept.collect()} == set(low) and kept.columns == ["doc_id", "text", "node"]
    assert near_duplicate_components(docs.limit(0), hasher).count() == 0


def test_near_duplicates_within_a_template_family(spark):
    # Pages share most of a template; a few have a near copy, which shares some words of their own.
    rng = random.Random(11)
    template, fresh = [f"t{i}" for i in range(250)], iter(range(10**6))
    own = lambda n: [f"u{next(fresh)}" for _ in range(n)]
    pages, twins = [], []
    for i in range(900):
        part = own(44)
        pages.append(template + part)
        if i % 150 == 0:
            twins.append((i, 900 + len(twins)))
    pages += [template + pages[i][250:262] + own(32) for i, _ in twins]
    place = list(range(len(pages)))
    rng.shuffle(place)
    docs = spark.createDataFrame([(place[i], " ".join(p)) for i, p in enumerate(pages)], DOCS)
    hasher, known = MinHasher(words=4), WordHashes()
    sets = [hasher.shingles(" ".join(p), known) for p in pages]
    assert all(hasher.alike(sets[a], sets[b]) for a, b in twins) and not hasher.alike(sets[1], sets[2])
    got = {r.doc_id: r.component_id for r in near_duplicate_components(docs, hasher).collect()}
    expected = {i: i for i in place} | {max(place[a], place[b]): min(place[a], place[b]) for a, b in twins}
    assert got == expected
