"""Row order across a whole table without sorting it in one task."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: So many keys are half a megabyte, which each task gets.
MAX_BLOCKS = 1 << 16


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def with_next(df: DataFrame, key: str, column: str, added: str, rows_per_block: int = 2_000) -> DataFrame:
    """Add the ``column`` of the next row in ascending ``key`` (a whole number); the last row gets the first row's.

    Ties go by ``column``.  Rows move once, to blocks of successive keys.  A
    block also gets the first row of the block after it, which is dropped in the
    end.  ``__block`` and ``__place`` (a row's place in its block) stay in the
    result, so that further steps can work within blocks; rows with ``__guest``
    belong to the next block and are only there to be looked at.  There are at most
    ``MAX_BLOCKS`` blocks; beyond that size they grow, and spill while they are sorted.
    """
    blocks = min(MAX_BLOCKS, max(1, df.count() // rows_per_block))
    cuts = [i / blocks for i in range(blocks)]
    # One key for each block: each is a key of the table.
    found = df.agg(F.percentile_approx(key, cuts, 10 * blocks).alias("cuts"), F.min(key).alias("first")).first()
    starts = sorted({*(found.cuts or []), found.first} - {None}) or [0]
    literal = F.from_json(F.lit(json.dumps(starts)), "array<long>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))))
    # Binary search: how many blocks start at or before the key.
    block = let(literal, lambda at: F.aggregate(
        steps, F.lit(0), lambda n, s: F.when((n + s <= len(starts)) & (F.get(at, n + s - 1) <= F.col(key)), n + s)
        .otherwise(n)))
    before = F.when(F.col("__block") <= 1, len(starts)).otherwise(F.col("__block") - 1)
    first = let(literal, lambda at: F.get(at, F.col("__block") - 1)) == F.col(key)
    here, there = (F.struct(b.cast("int").alias("block"), F.lit(g).alias("guest"))
                   for b, g in ((F.col("__block"), False), (before, True)))
    spread = (df.withColumn("__block", block)
              .withColumn("__to", F.explode(F.when(first, F.array(here, there)).otherwise(F.array(here))))
              .withColumn("__block", F.col("__to.block")).withColumn("__guest", F.col("__to.guest")).drop("__to"))
    inside = Window.partitionBy("__block").orderBy("__guest", key, column)
    return spread.withColumn(added, F.lead(column).over(inside)).withColumn("__place", F.row_number().over(inside))
