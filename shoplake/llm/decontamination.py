"""Benchmark passages in training documents.

The words of all benchmark items form one suffix automaton.  Each document's
words run through it once; after every word the automaton knows the longest
passage ending there that some item contains.  Where that passage covers a whole
window of an item, its words are hit.
"""

from __future__ import annotations

import pickle
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.tables import in_portions, read_table, with_texts_read
from shoplake.session import new_run_dir

#: Lower-cases A-Z and blanks every other ASCII character but digits and a-z.
_LETTERS = bytes(b if b > 127 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32
                 for b in range(256))
WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters A-Z in lower case, and characters beyond ASCII."""
    return (text or "").encode().translate(_LETTERS).split()


class PassageAutomaton:
    """Suffix automaton of several word sequences.

    ``window``: how many successive words of an item count as a passage.  An item
    with fewer words, but not none, is one passage.
    """

    def __init__(self, items: Iterable[tuple[int, list[bytes]]], window: int) -> None:
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.shorter, self.length = [-1], [0]
        #: Items by the state that holds one of their windows.
        self.holders: dict[int, set[int]] = {}
        whole: dict[int, list[tuple[int, int]]] = {}
        ends = []
        for item, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
            ends.append((item, words))
        for item, words in ends:
            size, state = min(window, len(words)), 0
            for i, w in enumerate(words, 1):
                state = self.steps[state][w]
                if i >= window:
                    self.holders.setdefault(self._holding(state, window), set()).add(item)
            if 0 < size < window:
                whole.setdefault(self._holding(state, size), []).append((size, item))
        #: Short items that end where a state's passages end, with their sizes.
        self.short: list[tuple[tuple[int, int], ...]] = [()] * len(self.steps)
        for s in sorted(range(1, len(self.steps)), key=self.length.__getitem__):
            self.short[s] = self.short[self.shorter[s]] + tuple(whole.get(s, ()))

    def _extend(self, last: int, word: bytes) -> int:
        """Add a word after the state of an item's words so far."""
        known = self.steps[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None
        if known is None:
            new = self._state({}, self.length[last] + 1, 0)
            while last >= 0 and word not in self.steps[last]:
                self.steps[last][word] = new
                last = self.shorter[last]
            if last < 0:
                return new
            known = self.steps[last][word]
            if self.length[known] == self.length[last] + 1:
                self.shorter[new] = known
                return new
        twin = self._state(dict(self.steps[known]), self.length[last] + 1, self.shorter[known])
        self.shorter[known] = twin
        if new is not None:
            self.shorter[new] = twin
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = twin
            last = self.shorter[last]
        return twin if new is None else new

    def _state(self, steps: dict[bytes, int], length: int, shorter: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.shorter.append(shorter)
        return len(self.steps) - 1

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a state's passages."""
        while self.length[self.shorter[state]] >= size:
            state = self.shorter[state]
        return state

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Runs of hit words (end exclusive) and the items whose passages occur."""
        steps, shorter, length, short = self.steps, self.shorter, self.length, self.short
        state, matched, runs, items = 0, 0, [], set()
        for i, w in enumerate(words, 1):
            to = steps[state].get(w)
            while to is None and state:
                state = shorter[state]
                matched = length[state]
                to = steps[state].get(w)
            if to is None:
                continue
            state, matched = to, matched + 1
            size = 0
            if matched >= self.window:
                size = self.window
                items |= self.holders[self._holding(state, size)]
            for n, item in short[state]:
                if n <= matched:
                    size = max(size, n)
                    items.add(item)
            if size:
                start = i - size
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, i))
        return runs, items


class StoredAutomata:
    """Automata of a benchmark, each over a bounded part of it, in the shared folder.

    Tasks build them, and tasks that read documents load one at a time.
    """

    def __init__(self, benchmark: DataFrame, window: int, max_words: int = 500_000) -> None:
        """``benchmark``: item_id, text.  A part has about ``max_words`` words, or one item of more.

        A benchmark of usual size makes one.  NULL ids and texts, and texts without
        words, hold no passage.
        """
        rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
        # A word takes two characters at least, its end included.
        size = rows.agg(F.sum(F.length("text") + 1)).first()[0] or 0
        n_parts = max(1, -(-size // (2 * max_words)))
        folder = new_run_dir(benchmark.sparkSession, "passages")

        def build(part: pa.Table) -> pa.Table:
            items = sorted(zip(part["item_id"].to_pylist(), part["text"].to_pylist()))
            name = f"{folder}/{uuid.uuid4().hex}"
            store, path = fs.FileSystem.from_uri(name)
            store.create_dir(path.rpartition("/")[0], recursive=True)
            with store.open_output_stream(path, compression=None) as out:
                out.write(pickle.dumps(PassageAutomaton([(i, words_of(t)) for i, t in items], window)))
            return pa.table({"name": [name]})

        # One name per part.  A task that runs twice leaves a file that nobody reads.
        self.names = [r.name for r in rows.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(n_parts)).alias("part"))
                      .applyInArrow(build, "name string").collect()]

    @staticmethod
    def load(name: str) -> PassageAutomaton:
        store, path = fs.FileSystem.from_uri(name)
        with store.open_input_file(path) as f:
            return pickle.loads(f.read())

    def mark(self, documents: DataFrame, hits: str, items: str | None = None) -> DataFrame:
        """Add ``hits``, the places of all hit words of ``text``, ascending, and ``items``,
        the ids of the items whose passages occur."""
        parts = [f"__hit_{k}" for k in range(len(self.names))]
        for name, part in zip(self.names, parts):
            loaded: list[PassageAutomaton] = []

            def read(texts: list[str | None], name: str = name, loaded: list = loaded) -> list[list]:
                if not loaded:
                    loaded.append(self.load(name))
                found = [loaded[0].hits(words_of(t)) for t in texts]
                return [[[i for a, b in runs for i in range(a, b)] for runs, _ in found], [sorted(its) for _, its in found]]

            documents = with_texts_read(documents, "text", f"{part} array<int>, {part}_items array<long>", read)
        none = lambda kind: F.array().cast(f"array<{kind}>")
        joined = lambda names, kind: F.array_sort(F.array_distinct(F.concat(none(kind), *names)))
        found = documents.withColumn(hits, joined(parts, "int"))
        if items:
            found = found.withColumn(items, joined([f"{p}_items" for p in parts], "long"))
        return found.drop(*parts, *(f"{p}_items" for p in parts))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find the passages of ``benchmark`` (item_id, text) in ``documents`` (doc_id, text).

    Returns doc_id, n_words, ``hits`` (places of the hit words, ascending) and
    ``items`` (ids of the items with a passage in the document).  A NULL text has
    no words.  One row per input row, repeated ids included.
    """
    count = lambda texts: [[len(words_of(t)) for t in texts]]
    found = StoredAutomata(benchmark, window).mark(documents.select("doc_id", "text"), "hits", "items")
    return with_texts_read(found, "text", "n_words long", count).select("doc_id", "n_words", "hits", "items")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count hit words and benchmark items of each document, for windows of ten words."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    listed = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return hits.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
                       (F.size("hits") > 0).alias("contaminated"))


def without_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                     max_coverage: float = 0.5) -> DataFrame:
    """Documents with the benchmark's passages cut out.

    A document loses every hit run of words; one whose hit words are more than
    ``max_coverage`` of its words is left out.  ``n_chars``, if there, follows the
    new text.  Other rows and columns stay as they are.
    """
    schema = documents.schema
    text_at = documents.columns.index("text")
    size_at = documents.columns.index("n_chars") if "n_chars" in documents.columns else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_portions(batches):
            texts, keep, changed = b.column(text_at).to_pylist(), [], {}
            *columns, hits = b.columns
            for row, hit in enumerate(hits.to_pylist()):
                keep.append(not hit or len(hit) <= max_coverage * len(words_of(texts[row])))
                if hit:
                    changed[row] = texts[row] = _cut(texts[row], set(hit))
            if changed:
                columns[text_at] = pa.array(texts, columns[text_at].type)
                if size_at is not None:
                    sizes = columns[size_at].to_pylist()
                    for row, text in changed.items():
                        sizes[row] = len(text)
                    columns[size_at] = pa.array(sizes, columns[size_at].type)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pa.array(keep, pa.bool_()))

    return StoredAutomata(benchmark, window).mark(documents, "__hits").mapInArrow(cut, schema)


def _cut(text: str, hit: set[int]) -> str:
    """The text without the hit words and what stands between them."""
    kept, end, before = [], 0, False
    for i, m in enumerate(WORD.finditer(text)):
        if i in hit and not before:
            kept.append(text[end:m.start()])
        if i in hit:
            end = m.end()
        before = i in hit
    return "".join(kept) + text[end:]
