"""Scores of texts under language models learnt from the corpus itself.

The model proper weighs byte contexts of all depths (``context_tree``).  Next to
it stands a plain baseline, the frequencies of single words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.context_tree import ContextTree, ScoreTable, grams, log10_of_bytes, parent_nodes
from shoplake.llm.near_duplicates import WordHashes
from shoplake.llm.tables import fold, in_portions, read_table, stored, with_texts_read

_UPPER_TO_LOWER = bytes(b + 32 if 65 <= b < 91 else b for b in range(256))
#: Bytes of text that are looked at together.
PORTION = 1 << 19


def lowered(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts in UTF-8 with A-Z in lower case, in portions of limited size."""
    part, size = [], 0
    for t in texts:
        part.append((t or "").encode().translate(_UPPER_TO_LOWER))
        size += len(part[-1])
        if size > PORTION:
            yield part
            part, size = [], 0
    if part:
        yield part


def _counted(texts: DataFrame, read: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], at_once: int = 3 << 19) -> DataFrame:
    """number, n (how often it occurs in the training texts) and uses (in all) of what
    ``read`` finds in ``texts`` (text, training), summed up within tasks first.

    ``read`` returns the numbers of some texts, one text after another, and how many
    each text has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in in_portions(batches):
            learnt, first = b.column(1).to_numpy(zero_copy_only=False).astype(float), 0
            for part in lowered(b.column(0).to_pylist()):
                found, sizes = read(part)
                new, place = np.unique(found, return_inverse=True)
                n = np.bincount(place, np.repeat(learnt[first:first + len(part)], sizes), len(new))
                first += len(part)
                held.append((new, n, np.bincount(place, minlength=len(new))))
                size += len(new)
                if size > at_once:
                    held = [_summed(held)]
                    size = len(held[0][0])
                    # Numbers that hardly repeat are not worth holding.
                    if 2 * size > at_once:
                        yield _columns(**dict(zip(("number", "n", "uses"), held[0])))
                        held, size = [], 0
        if held:
            yield _columns(**dict(zip(("number", "n", "uses"), _summed(held))))

    return (texts.select("text", "training").mapInArrow(count, "number long, n long, uses long")
            .groupBy("number").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))


def _summed(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """The different numbers of all parts (numbers, values, ...), each with the sums of its values."""
    numbers, *values = map(np.concatenate, zip(*held))
    numbers, place = np.unique(numbers, return_inverse=True)
    return numbers, *(np.bincount(place, v, len(numbers)) for v in values)


def _columns(**values: np.ndarray) -> pa.RecordBatch:
    """Whole numbers, unsigned ones by their bits."""
    return pa.RecordBatch.from_pydict({k: v.view(np.int64) if v.dtype == np.uint64 else v.astype(np.int64) for k, v in values.items()})


def score_grams(counted: DataFrame, depth: int, per_task: int = 250_000) -> DataFrame:
    """log10 probability of the last byte of each gram, by a tree of contexts of ``depth`` bytes.

    ``counted``: number, n (0 for grams that the model has not seen) and uses; adds score.
    Contexts that end with the same two bytes are weighed in one task.  Those of fewer
    bytes, at most 65,536 grams, are weighed on top of these.
    """
    n_tasks = max(1, -(-counted.count() // per_task))
    dealt = counted.repartition(n_tasks, F.shiftright("number", 8).bitwiseAND(0xFFFF))

    def weighed(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, np.ndarray, ContextTree | None]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return None, np.empty(0, np.uint64), None
        rows = pa.Table.from_batches(held)
        numbers, n = rows["number"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        return rows, numbers, ContextTree(numbers[n > 0], n[n > 0], depth, 2)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bit, (nodes, weights) in enumerate(tree.weighted if (tree := weighed(batches)[2]) else []):
            above, place = np.unique(parent_nodes(nodes, 1, bit), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(above), bit, np.int32)), pa.array(above.view(np.int64)),
                                              pa.array(np.bincount(place, weights, len(above)))], ["bit", "node", "weight"])

    below = (dealt.mapInArrow(weigh, "bit int, node long, weight double").groupBy("bit", "node")
             .agg(F.sum("weight").alias("weight")).orderBy("bit", "node").toArrow())
    bit, node, weight = (below[c].to_numpy() for c in below.column_names)
    pairs = (counted.where("n > 0").groupBy(F.col("number").bitwiseAND(0xFFFF).alias("number"))
             .agg(F.sum("n").alias("n")).toArrow())
    top = ContextTree(pairs["number"].to_numpy().view(np.uint64), pairs["n"].to_numpy(), 1, 0,
                      [(node[bit == i].view(np.uint64), weight[bit == i]) for i in range(8)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, numbers, tree = weighed(batches)
        if rows:
            found = pa.array(log10_of_bytes(numbers, tree, top).astype(np.float32))
            yield from rows.select(["number", "n", "uses"]).append_column("score", found).to_batches()

    return dealt.mapInArrow(score, "number long, n long, uses long, score float")


def most_used(scored: DataFrame, n: int) -> ScoreTable:
    """The scores (number, uses, score) of up to ``n`` of the most used numbers, for tasks to hold."""
    size = F.floor(8 * F.log2("uses"))
    least, held = None, 0
    # At most a few hundred rows.
    for r in scored.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += r["count"]
        if held > n:
            break
        least = r["size"]
    chosen = scored.where(F.lit(False) if least is None else size >= least)
    rows = chosen.select("number", "score").toArrow()
    numbers, scores = rows["number"].to_numpy().view(np.uint64), rows["score"].to_numpy()
    order = np.argsort(numbers)
    return ScoreTable(numbers[order], scores[order])


def _words(part: list[bytes], known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and how many each text has."""
    split = [t.split() for t in part]
    n = np.array([len(s) for s in split], np.int64)
    return np.fromiter((known[w] for s in split for w in s), np.uint64, n.sum()), n


def score_texts(documents: DataFrame, training: Column, depth: int = 5, common_words: int = 200_000,
                common_grams: int = 1 << 21) -> DataFrame:
    """Score all ``documents`` (doc_id, text), learning from those for which ``training`` holds.

    Returns doc_id; n_tokens, its words and one end; n_known, how many of these
    the training documents have; train_tokens, their number there; base_score, the
    log10 probability by single-token frequencies with half a count added; and
    score, the log10 probability by a context tree of ``depth`` bytes, of the text with
    A-Z in lower case.  A NULL text counts as empty.  One row per input row.

    Words are known by 64-bit hashes.  The most used words and grams are looked up where
    the text is read; all others meet their scores in a join.
    """
    documents = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    scored_grams = stored(score_grams(stored(_counted(documents, lambda part: grams(part, depth)), "grams"), depth), "gram-scores")
    words = stored(_counted(documents, lambda part: _words(part, WordHashes())), "words")
    ends = documents.where("training").count()
    total, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    room = total + 0.5 * (distinct + 1)
    end_score = float(np.log10((ends + 0.5) / room))
    scored_words = words.withColumn("score", F.log10((F.col("n") + 0.5) / room))
    common = most_used(scored_words.where("n > 0"), common_words)
    context = most_used(scored_grams, common_grams)

    def read(texts: list[str | None]) -> list[list]:
        known, out = WordHashes(), [[] for _ in range(8)]
        for part in lowered(texts):
            found, sizes = _words(part, known)
            value, hit = common.find(found)
            bytes_, lengths = grams(part, depth)
            byte_value, byte_hit = context.find(bytes_)
            out[0] += (sizes + 1).tolist()
            out[1] += (_sums(hit, sizes) + (ends > 0)).tolist()
            out[2] += (_sums(value, sizes) + end_score).tolist()
            out[3] += _sums(byte_value, lengths).tolist()
            for i, rest in ((4, _rest(found, hit, sizes)), (6, _rest(bytes_, byte_hit, lengths))):
                for numbers, times in rest:
                    out[i].append(numbers)
                    out[i + 1].append(times)
        return out

    scored = stored(with_texts_read(
        documents.drop("training"), "text", "n_tokens long, n_common long, common_score double, common_bytes double, "
        "words array<long>, word_times array<long>, grams array<long>, gram_times array<long>", read).drop("text")
        .withColumn("row", F.monotonically_increasing_id()), "scored")

    def rare(kind: str, scores: DataFrame) -> DataFrame:
        met = scored.select("row", F.explode(F.arrays_zip(F.col(f"{kind}s").alias("number"), F.col(f"{kind}_times").alias("times"))).alias("w"))
        return (met.select("row", "w.*").join(scores, "number").groupBy("row")
                .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias(f"rare_{kind}s"),
                     F.sum(F.col("times") * F.col("score")).alias(f"rare_{kind}_score")))

    or_none = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rare("word", scored_words), "row", "left").join(rare("gram", scored_grams), "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + or_none("rare_words")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("common_score") + or_none("rare_word_score")).alias("base_score"),
        (F.col("common_bytes") + or_none("rare_gram_score")).alias("score"))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over stretches of the given ``sizes``."""
    last, sums = np.cumsum(sizes), np.concatenate([[0], np.cumsum(values)])
    return sums[last] - sums[last - sizes]


def _rest(numbers: np.ndarray, hit: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per stretch, the different numbers that were not hit, and how often each occurs."""
    last = np.cumsum(sizes)
    missed = sizes - _sums(hit, sizes)
    for a, b, some in zip(last - sizes, last, missed):
        found, times = np.unique(numbers[a:b][~hit[a:b]], return_counts=True) if some else (numbers[:0], last[:0])
        yield found.view(np.int64), times


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with models that have not seen the held-out fold."""
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False))
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out).select("doc_id", "held_out", *scored.columns[1:])
