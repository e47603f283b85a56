"""Raw CSV files read from storage, large ones by several tasks.

Files bind their columns by their own header: all are read as text fields first, and
the first record of each file names its fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplake.sources.store import Fs

#: A field: quoted, with what follows the closing quote, or plain.  Only a quote at its
#: start opens a field.
_FIELD = re.compile(r',(?:("[^"]*+(?:""[^"]*+)*+")([^,]*+)|([^,]*+))')
#: A line at whose end a quoted field is still open.
_OPEN = re.compile(r'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+),)*+"[^"]*+(?:""[^"]*+)*+\Z')

INPUTS = "folder STRING, file_name STRING, table_name STRING, outcome STRING, landed_at TIMESTAMP_NTZ"


def loader_inputs(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """The ``raw_<table>.csv`` files directly in ``folders`` of ``root``, with the
    outcome of those that are not to be read: 'collision' or 'empty'.

    This takes file names and sizes only, a few per delivered folder.
    """
    fs, found = Fs(spark), []
    for folder in folders:
        inputs = [(name, name[4:].split(".")[0], size, at) for name, size, at in fs.files(f"{root}/{folder}")
                  if name.startswith("raw_") and name.endswith(".csv")]
        tables = [table for _, table, _, _ in inputs]
        found += [(folder, name, table, "collision" if tables.count(table) > 1 else None if size else "empty", at)
                  for name, table, size, at in inputs]
    rows = spark.createDataFrame(found, INPUTS.replace("landed_at TIMESTAMP_NTZ", "millis LONG"))
    at = F.timestamp_millis("millis").cast("timestamp_ntz")
    return rows.withColumn("landed_at", at).drop("millis")


def _lines(spark: SparkSession, root: str, files: list[tuple[str, str]]) -> DataFrame:
    """The lines of ``files`` in order, with the place in the file where their task's share starts."""
    start = len(unquote(Fs(spark).qualify(root)).rstrip("/")) + 2
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # Local paths are spelled file:/x by some readers and file:///x by others.
    path = F.substring(F.regexp_replace(path, r"^file:/+", "file:/"), start, 1 << 30)
    return (spark.read.option("lineSep", "\n").text([f"{root}/{folder}/{name}" for folder, name in files])
            .select(F.regexp_extract(path, "^(.*)/", 1).alias("folder"), F.substring_index(path, "/", -1).alias("file_name"),
                    F.col("_metadata.file_block_start").alias("share"), F.col("value").cast("binary").alias("line")))


def _by_share(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Rows by folder, file and share, the first three columns."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    return groupby(rows, lambda row: row[:3])


def _open_after(line: str, inside: bool) -> bool:
    """Whether a quoted field goes on after ``line``, which starts ``inside`` one or not."""
    return '"' in line and _OPEN.match('"' + line if inside else line) is not None or inside and '"' not in line


def _unfinished(lines: DataFrame) -> DataFrame:
    """Where quoted fields cross the borders of shares: folder, file_name, and the shares
    after ``over`` up to ``until`` that start inside one."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, rows in _by_share(batches):
            outside, inside = False, True
            for row in rows:
                line = row[3].decode(errors="replace")
                same = outside == inside
                outside = _open_after(line, outside)
                inside = outside if same else _open_after(line, inside)
            yield pa.RecordBatch.from_pylist([{"folder": share[0], "file_name": share[1], "share": share[2],
                                               "if_outside": outside, "if_inside": inside}])

    # Lines without quotes change nothing.  What is left is a row per share.
    states = (lines.where(F.contains("line", F.lit(b'"'))).mapInArrow(
        ends, "folder string, file_name string, share long, if_outside boolean, if_inside boolean"))
    in_file = Window.partitionBy("folder", "file_name").orderBy("share")
    # A share that ends alike either way settles the state; one that swaps it turns it over.
    swaps = F.sum(F.when(F.col("if_outside") & ~F.col("if_inside"), 1).otherwise(0)).over(in_file)
    settled = F.when(F.col("if_outside") == F.col("if_inside"), (F.col("swaps") + F.col("if_outside").cast("int")) % 2)
    state = (F.coalesce(F.last(settled, ignorenulls=True).over(in_file), F.lit(0)) + F.col("swaps")) % 2
    return (states.withColumn("swaps", swaps).withColumn("open", state == 1)
            .withColumn("until", F.coalesce(F.lead("share").over(in_file), F.lit((1 << 63) - 1)))
            .where("open").select("folder", "file_name", F.col("share").alias("over"), "until"))


def fields_of(record: str) -> list[str | None]:
    """The fields of a CSV record; empty ones are NULL."""
    if '"' not in record:
        return [f or None for f in record.split(",")]
    found = []
    for quoted, rest, plain in _FIELD.findall("," + record):
        found.append((quoted[1:-1].replace('""', '"') + rest if quoted else plain) or None)
    return found


RECORDS = "folder string, file_name string, rec_no long, fields array<string>, part string, goes_on boolean"


def read_records(spark: SparkSession, root: str, files: list[tuple[str, str]]) -> DataFrame:
    """Every CSV record of ``files`` (folder, file_name): those, rec_no ascending in
    each file, and its fields, as many as it has.

    Tasks share large files.  A first pass over the lines with quotes tells which shares
    start inside a quoted field, a second one reads the records.  Those that cross a
    border are put together from their parts.  Blank lines are no records.
    """
    if not files:
        return spark.createDataFrame([], RECORDS).select("folder", "file_name", "rec_no", "fields")
    lines = _lines(spark, root, files)
    # At most one row per share of a file, which is some 100 MB.
    open_ = F.broadcast(_unfinished(lines).withColumnsRenamed({"folder": "__folder", "file_name": "__file"}))
    within = ((F.col("folder") == F.col("__folder")) & (F.col("file_name") == F.col("__file"))
              & (F.col("share") > F.col("over")) & (F.col("share") <= F.col("until")))
    marked = lines.join(open_, within, "left").select(*lines.columns, F.col("over").isNotNull().alias("inside"))
    kinds = to_arrow_schema(StructType.fromDDL(RECORDS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for (folder, name, share), rows in _by_share(batches):
            held, first, inside, begun = [], 0, None, True
            for n, row in enumerate(rows):
                line = row[3].decode(errors="replace")
                if inside is None:
                    # A record that an earlier share began has a part here.
                    inside, begun = row[4], not row[4]
                if not held:
                    first = n
                held.append(line)
                inside = _open_after(line, inside)
                if inside:
                    continue
                record, held = "\n".join(held).removesuffix("\r"), []
                if not begun:
                    found.append((folder, name, share + first, None, record, False))
                elif record:
                    found.append((folder, name, share + first, fields_of(record), None, None))
                begun = True
                if len(found) >= 10_000:
                    yield _table(found, kinds)
                    found = []
            if held:
                found.append((folder, name, share + first, None, "\n".join(held), True))
        yield _table(found, kinds)

    # Lines take at least a byte each, so share + line number ascends through a file.
    records = marked.mapInArrow(read, RECORDS).checkpoint(eager=True)
    in_file = Window.partitionBy("folder", "file_name").orderBy("rec_no")
    after = F.coalesce(F.lag("goes_on").over(in_file), F.lit(False))
    whole = (records.where("part is not null").withColumn("record", F.sum(F.when(after, 0).otherwise(1)).over(in_file))
             .groupBy("folder", "file_name", "record")
             .agg(F.min("rec_no").alias("rec_no"), F.array_sort(F.collect_list(F.struct("rec_no", "part"))).alias("parts"))
             .select("folder", "file_name", "rec_no", F.array_join("parts.part", "\n").alias("part")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fields = pa.array([fields_of(p) for p in b.column(3).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*b.columns[:3], fields], ["folder", "file_name", "rec_no", "fields"])

    shape = "folder string, file_name string, rec_no long, fields array<string>"
    return records.where("part is null").select("folder", "file_name", "rec_no", "fields").union(whole.mapInArrow(join, shape))


def _table(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)


def with_headers(records: DataFrame) -> DataFrame:
    """Data records with the header of their file, which is its first record.

    Of a header's fields only those up to its last name are kept.  Records stay in the
    tasks that read them: one row per file goes to all of them."""
    keys = ["folder", "file_name"]
    heads = records.groupBy(*keys).agg(F.min_by("fields", "rec_no").alias("header"),
                                       F.min("rec_no").alias("first"))
    named = F.size("header") - F.coalesce(
        F.array_position(F.transform(F.reverse("header"), lambda v: v.isNotNull()), True), F.lit(1)) + 1
    heads = heads.withColumn("header", F.slice("header", 1, named.cast("int")))
    fields = F.transform("header", lambda _, i: F.get("fields", i))
    return records.join(F.broadcast(heads), keys).where("rec_no > first").drop("first").withColumn("fields", fields)
