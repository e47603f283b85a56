"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: Column, folds: int = 5) -> Column:
    """The fold of a row: CRC-32 of its key, written as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    path = f"{new_run_dir(df.sparkSession, name)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batch: pa.RecordBatch, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in slices of up to ``size`` bytes or of one row.

    What a task makes of a slice is many times its size, and a batch may hold thousands of long texts.
    """
    if batch.nbytes <= size or batch.num_rows < 2:
        yield batch
        return
    half = batch.num_rows // 2
    yield from portions(batch.slice(0, half), size)
    yield from portions(batch.slice(half), size)


def in_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, in portions."""
    return chain.from_iterable(map(portions, batches))


def with_texts_read(df: DataFrame, column: str, added: str,
                    read: Callable[[list[str | None]], list[list]]) -> DataFrame:
    """Append the columns ``added`` (a DDL list), which ``read`` makes from a portion of the texts.

    All other columns pass through unchanged, NULLs included.
    """
    new = StructType.fromDDL(added)
    kinds = to_arrow_schema(new)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_portions(batches):
            made = read(b.column(column).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*b.columns, *(pa.array(v, f.type) for v, f in zip(made, kinds))],
                names=[*b.schema.names, *kinds.names])

    return df.mapInArrow(extend, StructType([*df.schema, *new]))
