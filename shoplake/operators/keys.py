"""Surrogate keys and key lookups.

Dense numbering 1..N in a total order is what ``row_number()`` over a
global ``ORDER BY`` gives, but that window runs in a single task.  Here the
rows are range-partitioned and sorted by the full order (so a hot natural key
with many distinct rows is spread over several partitions), each row gets its
position inside its partition, the result is checkpointed once (range bounds
come from sampling and could differ on a recomputation), and per-partition
row counts -- one number per partition -- turn local positions into global
ones.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PART = "__part"
_POS = "__pos"


def assign_keys(df: DataFrame, key: str, order_by: list[Column],
                start_after: int = 0) -> tuple[DataFrame, int]:
    """Add ``key`` = start_after + 1 .. start_after + N in ``order_by`` order.

    Returns the keyed rows and N.  The rows keep the range partitioning of
    the sort (partition i holds the i-th key range, in key order), so a
    table clustered by this key can be written without another shuffle.
    Lineage is cut by a reliable checkpoint in the shared checkpoint folder;
    the rows are persisted first so writing the checkpoint does not sort
    them a second time.
    """
    ordered = (df.orderBy(*order_by)
               .withColumn(_PART, F.spark_partition_id())
               .withColumn(_POS, F.monotonically_increasing_id()))
    ordered = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered_cp = ordered.checkpoint(eager=True)
    finally:
        ordered.unpersist()
    # One row per partition: bounded by the partition count, not the data.
    counts = {r[0]: r[1] for r in
              ordered_cp.groupBy(_PART).agg(F.count(F.lit(1))).collect()}
    n_parts = max(counts, default=-1) + 1
    offsets, total = [], 0
    for p in range(n_parts):
        offsets.append(total)
        total += counts.get(p, 0)
    offset = (F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col(_PART) + 1)
              if offsets else F.lit(0))
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    keyed = (ordered_cp.withColumn(key, (F.lit(start_after) + offset + local + 1)
                                   .cast("bigint"))
             .drop(_PART, _POS))
    return keyed, int(total)


def lookup_key(df: DataFrame, dim: DataFrame, on: str, dim_on: str,
               take: str, alias: str | None = None) -> DataFrame:
    """Swap a natural reference for a dimension's surrogate key.

    Left join on exact equality (NULL matches nothing): unmatched rows stay
    with a NULL key, and a reference matching k dimension rows gives k rows.
    Join strategy is left to Spark: a dimension whose stored size is under
    the broadcast threshold is broadcast, larger ones sort-merge with
    adaptive skew splitting of hot references.
    """
    out = alias or take
    right = dim.select(F.col(dim_on).alias("__lk"), F.col(take).alias(f"__lk_{out}"))
    joined = df.join(right, df[on] == right["__lk"], "left").drop("__lk")
    return joined.withColumnRenamed(f"__lk_{out}", out)
