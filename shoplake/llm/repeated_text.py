"""Removal of text that an earlier document already has.

A byte goes if a string of ``length`` bytes around it also occurs in a document
with a smaller id.  Sorting every suffix of the corpus would move each byte many
times, so the suffixes are sorted where equal strings can meet:

1. Every window of ``length`` bytes picks the 16 bytes in it with the smallest hash
   as its anchor.  Equal windows pick equal anchors, and neighbouring windows mostly
   share one, so a run of windows travels as one piece of text.
2. Anchors that occur once in the corpus can hold no repeat.  Only the others' runs
   travel, to the shard of their anchor.
3. A shard sorts the windows of its runs and finds the smallest document of each.
   Runs that are equal from end to end are sorted once.

Documents are dealt into portions by a hash of their id.  Each portion keeps one run
of several equal ones, so an anchor that a third of all documents have reaches its
shard once per portion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.suffix_sort import deep_shallow_order, leading_words
from shoplake.llm.tables import read_table

ANCHOR = 16
STEP_BITS = 18


class Portion:
    """The documents of one portion, joined in ascending id."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [(t or "").encode() for t in table["text"].to_pylist()]
        self.ids = np.array(table["doc_id"].to_pylist(), object)
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = self.ends - [len(t) for t in texts]
        self.blob = b"".join(texts)
        self.text = np.frombuffer(self.blob, np.uint8)

    def runs(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchor hash, first window and end of the windows of each run, in parts."""
        over = np.zeros(len(self.text) + 1, np.int8)
        np.add.at(over, np.maximum(self.starts, self.ends - length + 1), 1)
        np.add.at(over, self.ends, -1)
        fits = np.cumsum(over[:-1], dtype=np.int8) == 0
        for at in range(0, len(self.text) - length + 1, 1 << STEP_BITS):
            part = self.text[at:at + (1 << STEP_BITS) + length - 1]
            words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)).astype(np.uint64)
            hashes = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(1))
            hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            hashes ^= hashes >> np.uint64(32)
            bits = np.uint64(STEP_BITS + 1)
            least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
            width, left = 1, length - ANCHOR + 1
            while left > width:
                step = min(width, left - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            place = (least & np.uint64((1 << STEP_BITS + 1) - 1)).astype(np.int64)
            ok = fits[at:at + len(place)]
            first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (ok[1:] != ok[:-1])]))
            end = np.append(first[1:], len(place))
            kept = ok[first]
            yield hashes[place[first[kept]]], at + first[kept], at + end[kept]


def _found(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(schema), schema)],
                                schema=schema)


ANCHORS = pa.schema([("shard", pa.int32()), ("portion", pa.int32()), ("anchors", pa.binary())])
RUNS = pa.schema([("shard", pa.int32()), ("portion", pa.int32()), ("cuts", pa.binary()), ("packed", pa.binary())])
CUTS = pa.schema([("portion", pa.int32()), ("cuts", pa.binary())])
RUN = np.dtype([("anchor", "<u4"), ("size", "<u2"), ("at", "<i8"), ("doc", "<i8")])


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Slices of a sorted array with one shard each."""
    first = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]])) if len(shard) else []
    for a, b in zip(first, np.append(first[1:], len(shard))):
        yield int(shard[a]), slice(a, b)


def repeated_bytes(documents: DataFrame, length: int = 50, rows_per_portion: int = 4_096) -> DataFrame:
    """Find the bytes of ``documents`` (doc_id, text) that an earlier document has.

    Returns doc_id, text, and ``cuts``: start and end of the maximal runs of removed
    bytes, in ascending order.  Texts are taken in UTF-8; a NULL text is empty.
    Strings are judged on the input, and none reaches from one document to the next.
    Rows that repeat an id do not count as earlier than each other.  Rows without an
    id are left out.
    """
    n = max(1, -(-documents.count() // rows_per_portion))
    portions = (documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
                .withColumn("portion", F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int")))
    shards = np.uint64(n)
    short = lambda hashes: (hashes // shards).astype(np.uint32)

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([np.empty(0, np.uint64), *(h for h, _, _ in Portion(table).runs(length))]))
        shard = (found % shards).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        found, shard = short(found[order]), shard[order]
        return _table(ANCHORS, [(s, key[0].as_py(), found[part].tobytes()) for s, part in _by_shard(shard)])

    def in_several(table: pa.Table) -> pa.Table:
        lists = [np.unique(np.frombuffer(x, np.uint32)) for x in table["anchors"].to_pylist()]
        every, times = np.unique(np.concatenate(lists), return_counts=True)
        every = every[times > 1]
        return _table(ANCHORS, [(s, p, np.intersect1d(x, every, assume_unique=True).tobytes())
                                for s, p, x in zip(table["shard"].to_pylist(), table["portion"].to_pylist(), lists)])

    def repeated_runs(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return RUNS.empty_table()
        mine = Portion(table)
        hashes, start, end = (np.concatenate([np.empty(0, k), *x]) for k, x in
                              zip((np.uint64, np.int64, np.int64), list(zip(*mine.runs(length))) or [(), (), ()]))
        name = (hashes % shards << np.uint64(32)) | short(hashes)
        values, times = np.unique(name, return_counts=True)
        elsewhere = [np.frombuffer(a, np.uint32).astype(np.uint64) | np.uint64(s << 32)
                     for s, a in zip(shared["shard"].to_pylist(), shared["anchors"].to_pylist())]
        wanted = np.isin(name, np.concatenate([values[times > 1], *elsewhere]))
        name, start, end = name[wanted], start[wanted], end[wanted] + length - 1
        doc = mine.ids[np.searchsorted(mine.ends, start, "right")]
        owner, cuts, sent = {}, [], []
        for i, (a, b, d) in enumerate(zip(start.tolist(), end.tolist(), doc)):
            if owner.setdefault(mine.blob[a:b], d) < d:
                cuts.append((a, b))
            else:
                sent.append(i)
        sent = np.array(sent, np.int64)
        sent = sent[np.argsort(name[sent], kind="stable")]
        rows = np.zeros(len(sent), RUN)
        rows["anchor"], rows["size"] = name[sent] & np.uint64(0xFFFFFFFF), (end - start)[sent]
        rows["at"], rows["doc"] = start[sent], doc[sent].astype(np.int64)
        zstd = zstandard.ZstdCompressor(level=1)
        out = [(0, key[0].as_py(), np.array(cuts, "<i8").tobytes(), b"")] if cuts else []
        for s, part in _by_shard((name[sent] >> np.uint64(32)).astype(np.int32)):
            text = b"".join(mine.blob[a:b] for a, b in zip(start[sent[part]].tolist(), end[sent[part]].tolist()))
            fields = b"".join(rows[f][part].tobytes() for f in RUN.names)
            out.append((s, key[0].as_py(), b"", zstd.compress(
                np.int64(part.stop - part.start).tobytes() + fields + text)))
        return _table(RUNS, out)

    def earlier(table: pa.Table) -> pa.Table:
        out = [(p, c) for p, c in zip(table["portion"].to_pylist(), table["cuts"].to_pylist()) if c]
        number, anchor, doc, pieces, sent = {}, [], [], [], []
        for portion, packed in zip(table["portion"].to_pylist(), table["packed"].to_pylist()):
            if not packed:
                continue
            rows, text = _unpacked(zstandard.decompress(packed))
            to = np.cumsum(rows["size"], dtype=np.int64)
            which = np.empty(len(rows), np.int64)
            for i, (a, b, d) in enumerate(zip((to - rows["size"]).tolist(), to.tolist(), rows["doc"].tolist())):
                piece = text[a:b]
                which[i] = k = number.setdefault(piece, len(number))
                if k == len(doc):
                    doc.append(d)
                    anchor.append(rows["anchor"][i])
                elif d < doc[k]:
                    doc[k] = d
            sent.append((portion, rows["at"].copy(), rows["size"].astype(np.int64), rows["doc"].copy(), which))
        doc = np.array(doc, np.int64)
        first, after = _earlier_windows(list(number), np.array(anchor, np.uint32), doc, length)
        for portion, at, size, its, which in sent:
            whole = its > doc[which]
            cuts = [np.stack([at[whole], (at + size)[whole]], 1)]
            # The smallest document with a run loses what others have of it in part.
            at, which = at[~whole], which[~whole]
            lo, hi = np.searchsorted(first[:, 0], which), np.searchsorted(first[:, 0], which, "right")
            many = np.repeat(np.arange(len(at)), hi - lo)
            k = np.arange(len(many)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[many]
            cuts.append(np.stack([at[many] + first[k, 1], at[many] + after[k]], 1))
            if len(cuts := np.concatenate(cuts)):
                out.append((portion, cuts.astype("<i8").tobytes()))
        return _table(CUTS, out)

    result = pa.schema([("doc_id", pa.int64()), ("text", pa.string()),
                        ("cuts", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def gathered(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return result.empty_table()
        mine = Portion(table)
        change = np.zeros(len(mine.text) + 1, np.int32)
        cuts = _found(found, "cuts", "<i8").reshape(-1, 2)
        np.add.at(change, cuts[:, 0], 1)
        np.add.at(change, cuts[:, 1], -1)
        gone = np.cumsum(change[:-1]) > 0
        rows = []
        for d, a, b in zip(mine.ids, mine.starts.tolist(), mine.ends.tolist()):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b].view(np.int8), [0]]))).reshape(-1, 2)
            rows.append((d, mine.blob[a:b].decode(), [{"start": s, "end": e} for s, e in edges.tolist()]))
        return _table(result, rows)

    by = lambda df, key: df.groupBy(key)
    several = by(by(portions, "portion").applyInArrow(anchors, "shard int, portion int, anchors binary"), "shard") \
        .applyInArrow(in_several, "shard int, portion int, anchors binary")
    runs = by(portions, "portion").cogroup(by(several, "portion")) \
        .applyInArrow(repeated_runs, "shard int, portion int, cuts binary, packed binary")
    cuts = by(runs, "shard").applyInArrow(earlier, "portion int, cuts binary")
    return by(portions, "portion").cogroup(by(cuts, "portion")).applyInArrow(
        gathered, "doc_id long, text string, cuts array<struct<start:long,end:long>>")


def _unpacked(raw: bytes) -> tuple[np.ndarray, bytes]:
    n = int(np.frombuffer(raw[:8], np.int64)[0])
    rows, at = np.empty(n, RUN), 8
    for f in RUN.names:
        size = n * RUN[f].itemsize
        rows[f] = np.frombuffer(raw[at:at + size], RUN[f])
        at += size
    return rows, raw[at:]


def _earlier_windows(pieces: list[bytes], anchor: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of each piece also occur in a piece of a smaller document.

    Returns rows (piece, start) and the ends of the bytes that such windows cover,
    by piece.
    """
    _, group, times = np.unique(anchor, return_inverse=True, return_counts=True)
    # A piece whose anchor has no other text is equal to all its copies.
    mixed = np.flatnonzero(times[group] > 1) if len(anchor) else np.empty(0, np.int64)
    size = np.array([len(pieces[i]) for i in mixed], np.int64)
    text = np.frombuffer(b"".join(pieces[i] for i in mixed), np.uint8)
    n = size - length + 1
    piece = np.repeat(np.arange(len(mixed)), n)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    at = place + np.repeat(np.cumsum(size) - size, n)
    if not len(at):
        return np.empty((0, 2), np.int64), np.empty(0, np.int64)
    order, equal = deep_shallow_order(leading_words(text, at, length))
    owner = doc[mixed][piece]
    first = np.flatnonzero(np.concatenate([[True], equal[1:] != equal[:-1]]))
    least = np.minimum.reduceat(owner[order], first)
    gone = np.zeros(len(at), bool)
    gone[order] = least[equal] < owner[order]
    new = gone & ~(np.concatenate([[False], gone[:-1]]) & (place > 0))
    last = gone & ~(np.concatenate([gone[1:], [False]]) & np.concatenate([place[1:] > 0, [False]]))
    a, b = np.flatnonzero(new), np.flatnonzero(last)
    return np.stack([mixed[piece[a]], place[a]], 1), place[b] + length


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without 50-byte strings of earlier ones."""
    found = repeated_bytes(read_table(spark, folder, "documents"))
    raw = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("cuts", lambda c: c["end"]))
    ends = F.concat(F.transform("cuts", lambda c: c["start"]), F.array(F.octet_length("text").cast("long")))
    kept = F.array_join(F.zip_with(starts, ends, lambda a, b: F.hex(F.substring(raw, a.cast("int") + 1, (b - a).cast("int")))), "")
    return found.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.aggregate("cuts", F.lit(0).cast("long"), lambda n, c: n + c["end"] - c["start"]).alias("n_removed"),
        F.size("cuts").cast("long").alias("n_spans"), F.sha2(F.unhex(kept), 256).alias("kept_sha256"))
