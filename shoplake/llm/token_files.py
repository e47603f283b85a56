"""Token ids of documents in seekable compressed files.

A data set is a folder of ``.ids.zst`` files and a manifest.  Each file is a
series of independent Zstandard frames followed by two skippable frames:

* the document index: the id and token count of each document, in order;
* the seek table of the Zstandard seekable format: compressed size, content
  size and checksum (low 32 bits of XXH64) of each frame.

Frames hold the whole id sequences of successive documents as little-endian
unsigned 32-bit integers.  Any Zstandard decoder reads a file from end to end;
a reader who wants some documents decompresses only their frames.
"""

from __future__ import annotations

import json
import os
import re
import struct
import threading
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.tables import read_table
from shoplake.session import new_run_dir

INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
SKIPPABLE, ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<III"), struct.Struct("<IBI")
CHECKSUMS = 0x80
MANIFEST = "manifest.json"


class DocumentEncoder:
    """Encodes texts with a tokenizer (its JSON text) that never joins text across
    white space, or a letter with a comma or full stop.

    Each distinct run of other characters is encoded once and remembered, up to
    ``remembered`` of them.  New runs are encoded many at a time, with a mark
    between them that the tokenizer turns into one id.
    """

    #: A word before a comma or full stop is a run of its own.
    RUN = re.compile(r"[^ \t\r\n,.]++(?<=[A-Za-z])(?=[,.])|[^ \t\r\n]+")
    MARK = "\x1e"

    def __init__(self, tokenizer: str, end_id: int, remembered: int = 800_000) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.end = struct.pack("<I", end_id)
        self.remembered, self.known = remembered, {}
        self.mark, *more = self._ids(self.MARK)
        if more:
            raise ValueError("the tokenizer needs several ids for a control character")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, runs: list[str]) -> None:
        plain = [r for r in runs if self.MARK not in r]
        for i in range(0, len(plain), 1_000):
            part = plain[i:i + 1_000]
            ids = self._ids(f" {self.MARK} ".join(part))
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids)) * 4
            raw, start = ids.tobytes(), 0
            for run, end in zip(part, ends.tolist(), strict=True):
                self.known[run] = raw[start:end]
                start = end + 4
        for run in set(runs).difference(plain):
            self.known[run] = self._ids(run).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text and the end id, as little-endian 32-bit integers."""
        texts = iter(texts)
        while part := [self.RUN.findall(t or "") for t in islice(texts, 500)]:
            runs = set().union(*part)
            if len(self.known) > self.remembered:
                self.known.clear()
            self._learn(list(runs.difference(self.known)))
            for found in part:
                yield b"".join(map(self.known.__getitem__, found)) + self.end


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, end_id: int) -> DocumentEncoder:
    """The encoder of a worker process; its tasks share what it remembers."""
    return DocumentEncoder(tokenizer, end_id)


def release_when_idle(seconds: float = 1.0) -> None:
    """Drop the shared encoder unless another task takes it within ``seconds``.

    Spark keeps worker processes for later stages, which need the memory themselves.
    """
    uses = shared_encoder.cache_info()

    def release() -> None:
        # A task that takes it just now has a reference of its own.
        if shared_encoder.cache_info() == uses:
            shared_encoder.cache_clear()

    timer = threading.Timer(seconds, release)
    timer.daemon = True
    timer.start()


class FrameWriter:
    """Writes one file; a frame is closed once it holds ``frame_bytes`` or more."""

    def __init__(self, out: pa.NativeFile, frame_bytes: int = 1 << 18) -> None:
        self.out, self.frame_bytes = out, frame_bytes
        self.zstd = zstandard.ZstdCompressor(level=1)
        self.pending, self.size, self.table = [], 0, []
        self.ids, self.counts = [], []

    def add(self, doc_id: int, tokens: bytes) -> None:
        self.ids.append(doc_id)
        self.counts.append(len(tokens) // 4)
        self.pending.append(tokens)
        self.size += len(tokens)
        if self.size >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        raw = b"".join(self.pending)
        packed = self.zstd.compress(raw)
        self.out.write(packed)
        self.table.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.pending, self.size = [], 0

    def finish(self) -> None:
        if self.pending:
            self._close_frame()
        index = self.zstd.compress(np.array([self.ids, self.counts], "<i8").tobytes())
        self.out.write(SKIPPABLE.pack(INDEX_MAGIC, len(index)) + index)
        self.table.append((SKIPPABLE.size + len(index), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        entries = b"".join(ENTRY.pack(*e) for e in self.table)
        self.out.write(SKIPPABLE.pack(SEEK_MAGIC, len(entries) + FOOTER.size) + entries
                       + FOOTER.pack(len(self.table), CHECKSUMS, FOOTER_MAGIC))


class FrameReader:
    """Random access to the documents of one file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        size = source.size()
        n, flags, magic = FOOTER.unpack(self._at(size - FOOTER.size, FOOTER.size))
        if magic != FOOTER_MAGIC or not flags & CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        table = self._at(size - FOOTER.size - n * ENTRY.size, n * ENTRY.size)
        self.table = np.frombuffer(table, "<u4").reshape(n, 3).astype(np.int64)
        self.packed_at = np.concatenate([[0], np.cumsum(self.table[:, 0])])
        self.raw_at = np.concatenate([[0], np.cumsum(self.table[:, 1])])
        index = self._at(self.packed_at[-2] + SKIPPABLE.size, self.table[-1, 0] - SKIPPABLE.size)
        self.ids, self.counts = np.frombuffer(zstandard.decompress(index), "<i8").reshape(2, -1)
        self.doc_at = 4 * np.concatenate([[0], np.cumsum(self.counts)])

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(int(start))
        return self.source.read(int(size))

    def frame(self, k: int) -> bytes:
        raw = zstandard.decompress(self._at(self.packed_at[k], self.table[k, 0]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.table[k, 2]:
            raise ValueError(f"frame {k} does not match its checksum")
        return raw

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
        """Place in the file, id and tokens of the wanted documents, or of all."""
        rows = (range(len(self.ids)) if wanted is None
                else np.flatnonzero(np.isin(self.ids, list(wanted))))
        at, raw = -1, b""
        for i in rows:
            k = int(np.searchsorted(self.raw_at, self.doc_at[i], "right")) - 1
            if k != at:
                at, raw = k, self.frame(k)
            start = self.doc_at[i] - self.raw_at[k]
            yield i, int(self.ids[i]), raw[start:start + 4 * self.counts[i]]


@dataclass(frozen=True)
class TokenFiles:
    """A written data set: its folder, and file names with the tokens before each."""

    folder: str
    files: list[tuple[str, int]]

    @staticmethod
    def open(folder: str) -> TokenFiles:
        store, path = fs.FileSystem.from_uri(folder)
        with store.open_input_stream(f"{path}/{MANIFEST}") as f:
            return TokenFiles(folder, [tuple(x) for x in json.loads(f.read())])

    def read(self, spark: SparkSession, wanted: list[int] | None = None) -> DataFrame:
        """doc_id, start (tokens of all documents before it) and tokens, one row per document."""
        store_uri = self.folder

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, path = fs.FileSystem.from_uri(store_uri)
            for name, before in ((r["name"], r["before"]) for b in batches for r in b.to_pylist()):
                with store.open_input_file(f"{path}/{name}") as f:
                    reader, rows, size = FrameReader(f), [], 0
                    for i, doc_id, tokens in reader.documents(wanted):
                        rows.append((doc_id, before + int(reader.doc_at[i]) // 4, tokens))
                        size += len(tokens)
                        if size > 1 << 23:
                            yield _batch(rows)
                            rows, size = [], 0
                    yield _batch(rows)

        files = spark.createDataFrame(self.files, "name string, before long")
        return (files.repartition(max(1, len(self.files)))
                .mapInArrow(read, "doc_id long, start long, tokens binary"))


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    ids, starts, tokens = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                                       pa.array(tokens, pa.binary())], ["doc_id", "start", "tokens"])


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str,
                      end_id: int = 1, n_files: int | None = None) -> TokenFiles:
    """Encode ``documents`` (doc_id, text) into ``folder``, in ascending doc_id order.

    A NULL text is an empty one: just the end id.  Repeated ids keep all their
    rows, ordered by text; rows without an id are refused.  An empty table gives
    a data set without files.  A task that runs again writes a file of its own,
    and the manifest, written last, names the one that counts.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    n_files = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .withColumn("doc_id", F.when(F.col("doc_id").isNull(), F.raise_error(
                   F.lit("a document without doc_id has no place in the order"))).otherwise(F.col("doc_id")))
               .repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, name = shared_encoder(tokenizer, end_id), None, f"{uuid.uuid4().hex}.ids.zst"
        store, path = fs.FileSystem.from_uri(folder)
        for b in batches:
            if not b.num_rows:
                continue
            if writer is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
                writer = FrameWriter(out)
            for doc_id, tokens in zip(b.column(0).to_pylist(), encoder.encode(b.column(1).to_pylist())):
                writer.add(doc_id, tokens)
        release_when_idle()
        if writer is not None:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pylist(
                [{"name": name, "first": writer.ids[0], "n_tokens": sum(writer.counts)}])

    # One row per file; ranges of ids do not overlap.
    written = sorted(ordered.mapInArrow(write, "name string, first long, n_tokens long").collect(),
                     key=lambda r: r.first)
    before = np.concatenate([[0], np.cumsum([r.n_tokens for r in written])]).astype(int).tolist()
    files = [(r.name, n) for r, n in zip(written, before)]
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{MANIFEST}") as f:
        f.write(json.dumps(files).encode())
    return TokenFiles(folder, files)


def token_digests(files: TokenFiles, spark: SparkSession) -> DataFrame:
    """Per document of a data set: doc_id, start, n_tokens, and CRC-32 of its tokens."""
    return files.read(spark).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def default_tokenizer() -> str:
    """The file of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder, and digest what they hold."""
    return encoded(read_table(spark, folder, "documents"), tokenizer_file)


def encoded(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write documents as token files in a new shared folder, and digest what they hold."""
    spark = documents.sparkSession
    files = write_token_files(documents, new_run_dir(spark, "token-files"), tokenizer_file or default_tokenizer())
    return token_digests(files, spark)
