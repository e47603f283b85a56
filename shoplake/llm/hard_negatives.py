"""Hard negatives: for an anchor and one of its positives, rows of other labels that
score a given share of the positive's score.

A positive's score sets a window for its negatives.  The windows of one anchor overlap,
so they are not searched one by one.  Their upper limits divide the scores into disjoint
slots, and each task keeps the best rows per slot of the scores it sees.  A window then
holds the best of its own slot and of all lower ones, down to its lower limit.

Anchors meet all rows in tiles of bounded size.  Scores are inner products of whole
numbers, so they are exact and do not depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import stored
from shoplake.llm.vectors import as_matrix


@dataclass(frozen=True)
class NegativeMiner:
    """``positives`` positives per anchor, up to ``negatives`` negatives for each.

    Components are multiplied by ``scale`` and rounded down.  A negative's score is
    between ``low`` and ``high`` percent of its positive's.  A tile holds about
    ``rows`` rows and ``anchors`` anchors.
    """

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90
    scale: int = 256
    rows: int = 8_192
    anchors: int = 8_192

    def mine(self, vectors: DataFrame, is_anchor: Column) -> DataFrame:
        """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

        ``vectors`` has vec_id, embedding and label.  A row without vec_id or label, or
        whose vector is NULL or has a component that is NULL or not finite, takes no
        part.  Of equal scores the smaller vec_id comes first.  Of rows that share a
        vec_id only the first by label and vector counts.  Shorter vectors go on with
        zeros.  Scores beyond 2**53 are rounded.
        """
        used = vectors.where("vec_id is not null and label is not null and embedding is not null").select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
        anchors = stored(used.where(is_anchor), "anchors")
        n_rows, n_anchors = used.count(), anchors.count()
        if not n_anchors:
            return vectors.sparkSession.createDataFrame(
                [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
        tiles = (-(-n_rows // self.rows), -(-n_anchors // self.anchors))
        near = self._scores(used, anchors, tiles, self._same_label)
        positives = (_best(near, ["anchor_id"], self.positives)
                     .select("anchor_id", F.col("rank").alias("place"), "other_id", "score"))
        positives = stored(positives, "positives")
        limits = positives.groupBy("anchor_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda p: p["score"]).alias("limits"))
        found = self._scores(used, anchors.join(limits, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"),
                             tiles, self._slots)
        # At most negatives x positives rows per anchor.
        kept = _best(found, ["anchor_id", "slot"], self.negatives)
        score = F.col("n.score")
        every = kept.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "score", "other_id")).alias("kept"))
        best_first = F.array_sort("kept", lambda a, b: F.when(a["score"] != b["score"], F.signum(b["score"] - a["score"]))
                                  .otherwise(F.signum(a["other_id"] - b["other_id"])).cast("int"))
        window = F.filter("kept", lambda n: n["slot"] >= F.col("place"))
        return (positives.join(every.withColumn("kept", best_first), "anchor_id")
                .select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"),
                        F.posexplode(F.slice(window, 1, self.negatives)).alias("rank", "n"))
                .where(100 * score >= self.low * F.col("positive_score"))
                .select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"),
                        F.col("n.other_id").alias("negative_id"), "positive_score", score.alias("negative_score")))

    def _scores(self, rows: DataFrame, anchors: DataFrame, tiles: tuple[int, int], keep: Callable) -> DataFrame:
        """What ``keep`` leaves of the scores in each tile: anchor_id, slot, other_id, score."""
        at = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = rows.select("*", at(tiles[0]).alias("i"), every(tiles[1]).alias("j"))
        right = anchors.select("*", at(tiles[1]).alias("j"), every(tiles[0]).alias("i"))

        def score(part: pa.Table, its_anchors: pa.Table) -> pa.Table:
            known, label, queries = self._one_per_id(its_anchors)
            other, labels, vectors = self._one_per_id(part)
            both = min(vectors.shape[1], queries.shape[1])
            found = [[np.empty(0, np.int64)] * 4]
            # A few anchors at a time, so that their scores stay small in memory.
            for start in range(0, len(queries), 256):
                scores = queries[start:start + 256, :both] @ vectors[:, :both].T
                for k, its in enumerate(scores, start):
                    anchor = known.slice(k, 1).to_pylist()[0]
                    slots, places = keep(anchor, its, other["vec_id"].to_numpy(), labels == label[k])
                    found.append([np.full(len(places), anchor["vec_id"]), slots, other["vec_id"].to_numpy()[places],
                                  its[places]])
            return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*found)],
                            names=["anchor_id", "slot", "other_id", "score"])

        return (left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))
                .applyInArrow(score, "anchor_id long, slot long, other_id long, score long"))

    def _one_per_id(self, rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """The rows that take part, by ascending vec_id, with labels and scaled vectors."""
        rows = rows.select([c for c in rows.column_names if c not in "ij"]).combine_chunks()
        vectors, whole = as_matrix(rows["embedding"].combine_chunks() if len(rows) else pa.array([], rows["embedding"].type))
        ids, label = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        order = np.flatnonzero(whole)
        order = order[np.argsort(ids[order], kind="stable")]
        if (np.diff(ids[order]) == 0).any():
            order = order[np.lexsort((*vectors[order].T[::-1], label[order], ids[order]))]
            order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
        return rows.drop_columns("embedding").take(order), label[order], np.floor(vectors[order] * self.scale)

    def _same_label(self, anchor: dict, scores: np.ndarray, ids: np.ndarray,
                    alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = np.flatnonzero(alike & (ids != anchor["vec_id"]))
        found = found[_highest(scores[found], self.positives)]
        return np.zeros(len(found)), found

    def _slots(self, anchor: dict, scores: np.ndarray, ids: np.ndarray,
               alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best rows per slot: slot n lies within the upper limits of the first n positives."""
        positive = np.array(anchor["limits"], float)
        at = np.flatnonzero(~alike & (100 * scores <= self.high * positive[0]) & (100 * scores >= self.low * positive[-1]))
        slot = (100 * scores[at, None] <= self.high * positive).sum(axis=1)
        slots, places = [np.empty(0, int)], [np.empty(0, int)]
        for s in np.unique(slot):
            inside = at[slot == s]
            places.append(inside[_highest(scores[inside], self.negatives)])
            slots.append(np.full(len(places[-1]), s))
        return np.concatenate(slots), np.concatenate(places)


def _highest(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, the first of equal ones first."""
    at = np.arange(len(scores))
    if len(scores) > n:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return at[np.argsort(-scores[at], kind="stable")][:n]


def _best(found: DataFrame, within: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*within).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
