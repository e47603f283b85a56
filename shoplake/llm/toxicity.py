"""Toxicity of documents, learnt from document labels only.

A document is a bag of sentences.  Each sentence has a probability of being
offensive, and the document is toxic if any of them is (noisy-or), or if its
label was set for a reason that no sentence shows (the leak).  Training fits the
sentence scores through that formula, so the offending sentences come out
although nobody marked them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.tables import fold, in_portions, read_table, with_texts_read

#: A sentence, unless it is blank.
STRETCH = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")


#: Lengths of the word beginnings that count as features besides whole words,
#: so that an inflected insult is known by its stem.
STEMS = (4, 5, 6)


def features(text: str) -> set[str]:
    """The distinct lower-case words of a text and their beginnings, as ``stem*``."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({f"{w[:n]}*" for w in words if len(w) > n} for n in STEMS))


def sentences(text: str) -> Iterator[re.Match]:
    return (m for m in STRETCH.finditer(text) if not m[0].isspace())


def sentence_features(text: str) -> Iterator[tuple[int, int, set[str]]]:
    """Start, end and features of each sentence."""
    for m in sentences(text):
        yield m.start(), m.end(), features(m[0])


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights of a sentence's log-odds, their offset, and the leak's."""

    weights: dict[str, float]
    bias: float
    leak: float

    def judge(self, text: str, threshold: float) -> tuple[float, list[tuple[int, int, float]]]:
        """A text's score, and the sentences at or above ``threshold``."""
        text = text or ""
        plain = self.bias
        calm = _softplus(plain)
        total, found = _softplus(self.leak), []
        if self.weights.keys().isdisjoint(features(text)):
            return _any(total + calm * sum(1 for _ in sentences(text))), found
        for start, end, words in sentence_features(text):
            hits = self.weights.keys() & words
            if not hits:
                total += calm
                continue
            rate = _softplus(plain + math.fsum(self.weights[w] for w in hits))
            total += rate
            if _any(rate) >= threshold:
                found.append((start, end, _any(rate)))
        return _any(total), found

    def accepted(self, batches: Iterator[pa.RecordBatch], threshold: float = 0.5) -> Iterator[pa.RecordBatch]:
        """The rows whose ``text`` scores below ``threshold``, read in small portions."""
        for b in in_portions(batches):
            yield b.filter(pa.array([self.judge(t, threshold)[0] < threshold
                                     for t in b.column("text").to_pylist()], pa.bool_()))


def _softplus(x: float) -> float:
    return x + math.log1p(math.exp(-x)) if x > 0 else math.log1p(math.exp(x))


def _any(rate: float) -> float:
    """The probability of at least one event when none has probability exp(-rate)."""
    return -math.expm1(-rate)


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        seen, toxic = Counter(), Counter()
        for text, label in zip(b.text, b.toxic):
            words = features(text or "")
            seen.update(words)
            if label:
                toxic.update(words)
        yield pd.DataFrame({"word": list(seen), "seen": list(seen.values()),
                            "toxic": [toxic[w] for w in seen]})


def fit(documents: DataFrame, labels: DataFrame, max_rows_per_label: int = 20_000,
        max_words: int = 4_096, min_documents: int = 4,
        min_evidence: float = 16.0) -> ToxicityModel:
    """Learn a model from ``labels`` (doc_id, toxic) and ``documents`` (doc_id, text).

    The sample is bounded: at most ``max_rows_per_label`` documents of either
    label, chosen by a hash of their id.  The vocabulary is the ``max_words``
    words and stems that at least ``min_documents`` toxic documents use, and use more often
    than others with a log-likelihood ratio of ``min_evidence`` or more.  Labels that are NULL or contradict each
    other for one document are not learnt from.  Without any toxic or any clean
    example the model knows no words and accepts every text.
    """
    clear = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
             .where("toxic = most").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")))
    totals = dict(clear.groupBy("toxic").count().collect())
    n_bad, n_good = totals.get(1, 0), totals.get(0, 0)
    nothing = ToxicityModel({}, -40.0, -40.0)
    if not n_bad or not n_good:
        return nothing
    halves = [clear.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_rows_per_label) for y in (0, 1)]
    # At most 2 * max_rows_per_label ids with labels.
    sample = F.broadcast(halves[0].union(halves[1]))
    bags = documents.select("doc_id", "text").join(sample, "doc_id").select("text", "toxic")

    counts = (bags.mapInPandas(_word_counts, "word string, seen long, toxic long")
              .groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")))
    bad, good = min(n_bad, max_rows_per_label), min(n_good, max_rows_per_label)
    a, b = F.col("toxic"), F.col("seen") - F.col("toxic")
    part = lambda k, n: F.when(k > 0, k * F.log(k * (bad + good) / (F.col("seen") * n))).otherwise(0.0)
    vocabulary = [r.word for r in counts.where((a >= min_documents) & (a * good > b * bad))
                  .withColumn("evidence", 2 * (part(a, bad) + part(b, good)))
                  .where(F.col("evidence") >= min_evidence)
                  .orderBy(F.desc("evidence"), "word").limit(max_words).collect()]
    if not vocabulary:
        return nothing
    number = {w: i for i, w in enumerate(sorted(vocabulary))}

    def bag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch.text, batch.toxic):
                plain, hits = 0, []
                for _, _, words in sentence_features(text or ""):
                    known = sorted(number[w] for w in words & number.keys())
                    plain += not known
                    if known:
                        hits.append(known)
                rows.append((label, plain, hits))
            yield pd.DataFrame(rows, columns=["toxic", "plain", "hits"])

    rows = bags.mapInPandas(bag, "toxic int, plain int, hits array<array<int>>").toArrow()
    weight = np.where(rows["toxic"].to_numpy() == 1, n_bad / bad, n_good / good)
    w, bias, leak = _fit_noisy_or(rows, weight, len(number))
    return ToxicityModel({k: float(w[i]) for k, i in number.items()}, bias, leak)


def _fit_noisy_or(rows: pa.Table, weight: np.ndarray, n_words: int, steps: int = 500,
                  rate: float = 0.1, shrink: float = 1e-4) -> tuple[np.ndarray, float, float]:
    """Maximum likelihood of the bag labels by Adam on all rows at once."""
    y, plain = (rows[c].to_numpy().astype(float) for c in ("toxic", "plain"))
    bags = rows["hits"].combine_chunks()
    sentences = bags.flatten()
    bag = np.repeat(np.arange(len(bags), dtype=np.int32), bags.value_lengths().to_numpy())
    word = sentences.flatten().to_numpy()
    sentence = np.repeat(np.arange(len(sentences), dtype=np.int32), sentences.value_lengths().to_numpy())
    weight = weight / weight.sum()
    x = np.concatenate([np.full(n_words, 1.0), [-6.0, -3.0]])
    m, v = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        z = x[-2] + np.bincount(sentence, x[word], len(sentences))
        total = (np.logaddexp(0, x[-1]) + plain * np.logaddexp(0, x[-2])
                 + np.bincount(bag, np.logaddexp(0, z), len(rows)))
        slope = weight * np.where(y > 0, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0)
        up = slope[bag] / (1 + np.exp(-z))
        grad = np.append(np.bincount(word, up[sentence], n_words) + shrink * x[:-2],
                         [up.sum() + (slope * plain).sum() / (1 + np.exp(-x[-2])),
                          slope.sum() / (1 + np.exp(-x[-1]))])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        x -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return x[:-2], float(x[-2]), float(x[-1])


SCORED = "score double, predicted int, offending array<struct<start:int,end:int,score:double>>"


def score(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Score each document and locate its offending sentences.

    Returns doc_id, score (0 to 1), predicted (1 from ``threshold``) and
    ``offending``: start, end (in characters) and probability of each sentence
    at or above ``threshold``.  A NULL text counts as empty and gets the leak's
    score.  One row per input row, whatever its id.
    """
    def judged(texts: list[str | None]) -> list[list]:
        found = [model.judge(t, threshold) for t in texts]
        return [[s for s, _ in found], [int(s >= threshold) for s, _ in found],
                [[{"start": i, "end": j, "score": p} for i, j, p in o] for _, o in found]]

    return with_texts_read(documents.select("doc_id", "text"), "text", SCORED, judged).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learnt outside the held-out fold."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id")) != 0)
    return (score(documents, fit(documents, labels))
            .withColumn("held_out", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)))
            .select("doc_id", "held_out", "score", "predicted", "offending"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model learnt from all labels does not reject.

    Rows keep their columns.  Repeated rows get equal scores, and a row with a
    NULL id is judged by its text like any other.
    """
    return documents.mapInArrow(fit(documents, labels).accepted, documents.schema)
