"""Vectors of the same label that point almost the same way.

Each vector is brought to length one and hashed by quantised random projections
(p-stable hashing for Euclidean distance) into one bucket of each table.  Vectors that
share a bucket are compared: first by the signs of 128 other projections, which takes 16
bytes a vector, then exactly, with the vectors of only those that may have a link.

Equal vectors count as one with a weight.  Large buckets are cut into a grid of cells,
so that no task holds a whole bucket; a cell gives sums and one link per vector, never
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.tables import read_table, stored
from shoplake.llm.vectors import as_matrix, groups


@dataclass(frozen=True)
class VectorHasher:
    """``tables`` tables, each keyed by ``projections`` projections in steps of ``width``.

    With the defaults, a pair whose cosine is just ``least`` shares no bucket once in
    200 times, one of cosine 0.97 once in 40,000.  A bucket holds one in 300 of all
    unrelated vectors of a label, so far larger tables want more of both.
    """

    least: float = 0.93
    tables: int = 17
    projections: int = 8
    width: float = 2.0
    #: Signs of 128 that may differ: five standard deviations over the mean at ``least``.
    #: Unrelated vectors differ in so few once in ten million pairs.
    apart: int = 34

    def factors(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        # Row by row, so that a component has the same factors in longer vectors.
        draw = np.random.default_rng(4_711).standard_normal((size, self.tables * self.projections + 128))
        return np.split(draw, [self.tables * self.projections], axis=1)

    @cached_property
    def shifts(self) -> np.ndarray:
        return np.random.default_rng(17).uniform(0, self.width, self.tables * self.projections)

    def codes(self, unit: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket keys, a column per table, and the signs as two numbers per vector."""
        steps, signs = self.factors(unit.shape[1])
        cells = np.floor((unit @ steps + self.shifts) / self.width).astype(np.int64).view(np.uint64)
        # Keys start far apart, so that small cell numbers cannot make two tables' keys equal.
        table = np.random.default_rng(29).integers(0, 1 << 63, self.tables, np.uint64)
        key = label.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) ^ table
        for cell in np.moveaxis(cells.reshape(len(unit), self.tables, self.projections), 2, 0):
            key = (key ^ cell) * np.uint64(0xD6E8FEB86659FD93)
            key ^= key >> np.uint64(32)
        bits = np.packbits(unit @ signs > 0, axis=1)
        return key.view(np.int64), np.ascontiguousarray(bits).view(np.int64)

    def hashed(self, vectors: DataFrame) -> DataFrame:
        """vec_id, same (equal for equal vectors of a label), signs and buckets.

        Rows that link with nothing have NULLs there: those without id, label or
        direction, or with a component that is no finite number.
        """
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                matrix, _ = as_matrix(b.column("embedding"))
                label = b.column("label").fill_null(0).to_numpy(zero_copy_only=False)
                usable = (matrix.any(axis=1) & b.column("label").is_valid().to_numpy(zero_copy_only=False)
                          & b.column("vec_id").is_valid().to_numpy(zero_copy_only=False))
                buckets, signs = self.codes(_unit(matrix), label)
                # Without the zeros at the end, of which a batch may add some.
                same = [xxhash.xxh3_128_digest(v.tobytes().rstrip(b"\0"), int(k) % (1 << 64)) if u else None
                        for v, k, u in zip(matrix + 0.0, label, usable)]
                keys, marks = ([k if u else None for k, u in zip(column, usable)] for column in (buckets, signs))
                yield pa.RecordBatch.from_arrays(
                    [b.column("vec_id"), pa.array(same, pa.binary()), pa.array(marks, pa.list_(pa.int64())),
                     pa.array(keys, pa.list_(pa.int64()))], ["vec_id", "same", "signs", "buckets"])

        return (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
                .mapInArrow(read, "vec_id long, same binary, signs array<long>, buckets array<long>"))


def _unit(matrix: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    largest = np.abs(matrix).max(axis=1, initial=0, keepdims=True)
    scaled = matrix / np.where(largest > 0, largest, 1)
    length = np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    return scaled / np.where(length > 0, length, 1)


def in_cells(members: DataFrame, per_part: int) -> DataFrame:
    """Sort ``members`` (bucket, node, ...) by bucket and cell, side by side.

    A bucket of more than ``per_part`` members is cut into parts, and each two parts
    meet in a cell of their own, on ``side`` 1 and 2.  The members of any other bucket,
    and those of one part among themselves, have side 0.
    """
    large = stored(members.groupBy("bucket").count().where(F.col("count") > per_part)
                   .select("bucket", F.ceil(F.col("count") / per_part).alias("parts")), "large-buckets")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    cell = lambda other: F.struct((F.least(part, other) * F.col("parts") + F.greatest(part, other)).alias("cell"),
                                  F.when(part == other, 0).when(part < other, 1).otherwise(2).alias("side"))
    cells = F.when(F.col("parts").isNull(), F.array(F.struct(F.lit(0).cast("long").alias("cell"), F.lit(0).alias("side"))))
    cells = cells.otherwise(F.transform(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1), cell))
    return (members.join(large, "bucket", "left").withColumn("at", F.explode(cells))
            .select(*members.columns, "at.cell", "at.side")
            .repartition("bucket", "cell").sortWithinPartitions("bucket", "cell"))


def _two_sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places of the members on both sides of a cell: the same twice unless two parts meet."""
    side = group["side"].to_numpy()
    every = np.arange(len(side))
    return (every, every) if side[0] == 0 else (every[side == 1], every[side == 2])


def _with_company(members: DataFrame, hasher: VectorHasher, per_part: int) -> DataFrame:
    """The members (bucket, node) that another one of the bucket resembles by its signs."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bucket", "cell"):
            if len(group) == 1:
                continue
            signs = np.stack(group["signs"].to_numpy()).view(np.uint64).T
            a, b = _two_sides(group)
            near = sum(np.bitwise_count(s[a, None] ^ s[b]) for s in signs) <= hasher.apart
            if a is b:
                np.fill_diagonal(near, False)
            found = np.union1d(a[near.any(axis=1)], b[near.any(axis=0)])
            if len(found):
                yield group.select(["bucket", "table", "node"]).take(found).combine_chunks().to_batches()[0]

    return in_cells(members, per_part).mapInArrow(read, "bucket long, table int, node long").distinct()


def _links(members: DataFrame, hasher: VectorHasher, per_part: int) -> DataFrame:
    """node, n (weight of the vectors it links with) and low (the smallest node of those
    that links in this cell lead to).  Nodes that share buckets of several tables are
    compared in the first of them."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bucket", "cell"):
            if len(group) == 1:
                continue
            group = group.combine_chunks().sort_by("node")
            unit = _unit(as_matrix(group["embedding"].combine_chunks())[0])
            a, b = _two_sides(group)
            linked = unit[a] @ unit[b].T >= hasher.least
            if a is b:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            keys = np.stack(group["buckets"].to_numpy())
            for earlier in range(group["table"][0].as_py()):
                linked &= keys[a, earlier, None] != keys[b, earlier]
            weight, nodes = group["n"].to_numpy(), group["node"].to_numpy()
            n, low = np.zeros(len(group), np.int64), np.arange(len(group))
            np.add.at(n, a, linked @ weight[b])
            if a is not b:
                np.add.at(n, b, weight[a] @ linked)
            while True:
                before = low.copy()
                np.minimum.at(low, a, np.where(linked, low[b], len(group)).min(axis=1, initial=len(group)))
                np.minimum.at(low, b, np.where(linked, low[a, None], len(group)).min(axis=0, initial=len(group)))
                low = low[low]
                if (low == before).all():
                    break
            found = n > 0
            yield pa.RecordBatch.from_arrays([pa.array(v[found]) for v in (nodes, n, nodes[low])], ["node", "n", "low"])

    return in_cells(members, per_part).mapInArrow(read, "node long, n long, low long")


def similar_vectors(vectors: DataFrame, hasher: VectorHasher = VectorHasher(), per_part: int = 2_048) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding, label) of equal label whose cosine is
    ``hasher.least`` or more.

    Returns one row per vector: vec_id, n_links and component_id, the smallest vec_id
    that links lead to.  A vector without label or direction (NULL, all zero, or with a
    component that is NULL or no finite number) links with nothing.  Shorter vectors
    count as going on with zeros.  vec_id is taken to be unique; rows without it stay alone.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    hashed = hasher.hashed(vectors)
    first = stored(hashed.where("same is not null").groupBy("same")
                   .agg(F.min(F.struct("vec_id", "signs", "buckets")).alias("first"), F.count("*").alias("n"))
                   .select("same", "n", F.col("first.vec_id").alias("node"), "first.signs", "first.buckets"), "vectors")
    members = first.select("node", "signs", F.posexplode("buckets").alias("table", "bucket"))
    near = stored(_with_company(members, hasher, per_part), "near-vectors")
    # Where the same vectors share buckets of several tables, the first such bucket will do.
    marks = F.xxhash64("node"), F.xxhash64(F.lit(1), "node")
    once = (near.groupBy("bucket", "table").agg(F.count("*").alias("size"), *(F.bit_xor(m).alias(f"m{i}")
                                                                            for i, m in enumerate(marks)))
            .groupBy("size", "m0", "m1").agg(F.min(F.struct("table", "bucket")).alias("kept")).select("kept.bucket"))
    whole = (near.join(once, "bucket", "left_semi").join(first.select("node", "n", "buckets"), "node")
             .join(vectors.select(F.col("vec_id").cast("long").alias("node"), "embedding"), "node"))
    links = stored(_links(whole, hasher, per_part), "vector-links")
    counts = links.groupBy("node").agg(F.sum("n").alias("others"))
    groups_ = connected_components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    known = (first.select("same", "node", "n").join(counts, "node", "left").join(groups_, "node", "left")
             .select("same", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    keyed = hashed.select("vec_id", "same")
    return (keyed.where("same is not null").join(known, "same").select("vec_id", "n_links", "component_id")
            .unionByName(keyed.where("same is null").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                            F.col("vec_id").alias("component_id"))))


def similar_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings, with the one vector kept of each component."""
    found = similar_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
