"""Vectors from Arrow columns, and groups of rows that arrive in sorted order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def as_matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers as rows of doubles, and which of them are whole.

    A list is whole if neither it nor any of its components is NULL and all are
    finite; others become zeros.  Shorter lists go on with zeros.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    whole = np.isfinite(out).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    out[~whole] = 0
    return out, whole


def groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The runs of rows with equal ``keys`` (numbers), however batches cut them."""
    held: list[pa.RecordBatch] = []
    last = None
    for b in batches:
        if not b.num_rows:
            continue
        values = np.stack([b.column(k).to_numpy(zero_copy_only=False) for k in keys])
        starts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        first = tuple(values[:, 0])
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *starts.tolist(), b.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            held.append(b.slice(start, end - start))
            if end < b.num_rows:
                yield pa.Table.from_batches(held)
                held = []
        last = tuple(values[:, -1])
    if held:
        yield pa.Table.from_batches(held)
