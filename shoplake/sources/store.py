"""Versioned Parquet tables with atomic publish.

Plain Parquet has no DELETE or MERGE, and Spark refuses to overwrite a table
it is reading.  A table here is therefore a folder of immutable data
versions plus a small commit log: ``<root>/<table>/_log/<n>.json`` names the
data folders of version ``n`` (one after a rewrite, several after appends),
its column list and table properties (such as the key high-water mark).  A writer first writes a fresh data folder, may
check it, and only then commits the log entry.  Readers always see the last
committed version, so a stopped job leaves the old state readable and a
rerun needs no cleanup.  One writer per table is assumed.

File-system access goes through Hadoop's ``FileSystem`` so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote
from zlib import crc32

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def plain_path(uri: str) -> str:
    """A file's path without URL escapes; local ones start with file:/ or file:///."""
    return re.sub("^file:/+", "file:/", unquote(uri))


def _key_digests(df: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """A number for each row's key (``__key``), of rows without a NULL in it, and the columns ``more``.

    Looking for files shuffles these instead of keys and paths.  Keys that share a number
    cost a rewrite that was not needed, never a wrong row.
    """
    return df.dropna(subset=keys).select(F.xxhash64(*keys).alias("__key"), *more)


class Fs:
    """Minimal Hadoop FileSystem wrapper for small metadata files."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        # Looked up once, as each part of a class name is a call of its own.
        self._path, self._file_util = self._jvm.org.apache.hadoop.fs.Path, self._jvm.org.apache.hadoop.fs.FileUtil
        self._object, self._system = self._jvm.java.lang.Object, self._jvm.java.lang.System
        self._strings = self._jvm.org.apache.commons.lang3.StringUtils
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _p(self, path: str):
        p = self._path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._p(path)
        return bool(fs.exists(p))

    def list_names(self, path: str) -> list[str]:
        fs, p = self._p(path)
        if not fs.exists(p):
            return []
        # One call for all names: a log may hold thousands of versions.
        found = self._file_util.stat2Paths(fs.listStatus(p))
        paths = self._gateway.new_array(self._object, len(found))
        self._system.arraycopy(found, 0, paths, 0, len(found))
        joined = self._strings.join(paths, "\n")
        return [p.rsplit("/", 1)[1] for p in joined.split("\n") if p]

    def files(self, path: str) -> list[tuple[str, int, int]]:
        """(name, length, modification millis) of the files directly in ``path``."""
        fs, p = self._p(path)
        return [(s.getPath().getName(), int(s.getLen()), int(s.getModificationTime()))
                for s in fs.listStatus(p) if s.isFile()]

    def qualify(self, path: str) -> str:
        fs, p = self._p(path)
        return str(fs.makeQualified(p))

    def delete(self, path: str) -> None:
        fs, p = self._p(path)
        fs.delete(p, False)

    def read_text(self, path: str) -> str:
        fs, p = self._p(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_atomic(self, path: str, text: str) -> None:
        """Write to a temporary name, then rename; fails if ``path`` exists."""
        fs, p = self._p(path)
        tmp = self._path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(p) or not fs.rename(tmp, p):
            fs.delete(tmp, False)
            raise RuntimeError(f"concurrent commit: {path} already exists")


@dataclass
class Version:
    """One committed version of a stored table."""

    number: int
    data: list[str]
    columns: list[tuple[str, str]]
    props: dict = field(default_factory=dict)

    @property
    def high_water_mark(self) -> int:
        return int(self.props.get("high_water_mark", 0))


class TableStore:
    """A folder of versioned tables; see the module docstring.

    ``compression`` is the Parquet codec of data files.  Many columns hold random ids written
    as text, in which faster codecs than Zstandard find next to nothing to save.
    """

    def __init__(self, spark: SparkSession, root: str, compression: str = "zstd"):
        self.spark = spark
        self.compression = compression
        self.root = root.rstrip("/")
        self.fs = Fs(spark)
        #: Data folders and versions that this store has made; it deletes no others.
        self._written: list[str] = []
        self._committed: set[tuple[str, int]] = set()

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def _last(self, name: str) -> int:
        """The number of the table's current version, 0 if it has none."""
        return max((int(n[:-5]) for n in self.fs.list_names(self._log(name))
                    if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def current(self, name: str) -> Version | None:
        last = self._last(name)
        return self.version(name, last) if last else None

    def version(self, name: str, n: int) -> Version:
        meta = json.loads(self.fs.read_text(f"{self._log(name)}/{n:08d}.json"))
        data = meta["data"] if isinstance(meta["data"], list) else [meta["data"]]
        return Version(n, data, [tuple(c) for c in meta["columns"]], meta.get("props", {}))

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """The table's rows in its committed column order.

        The version's data folders are read with its committed schema, so
        columns added after a folder was written read as NULL.
        """
        v = version or self.current(name)
        if v is None:
            raise FileNotFoundError(f"table {name!r} has no committed version")
        schema = ", ".join(f"`{c}` {t}" for c, t in v.columns)
        return self.spark.read.schema(schema).parquet(*v.data)

    def high_water_mark(self, name: str) -> int:
        v = self.current(name)
        return v.high_water_mark if v else 0

    def write_data(self, name: str, df: DataFrame, cluster_by: list[str] | None = None,
                   sort_within: list[str] | None = None) -> tuple[str, int]:
        """Write rows to a fresh, not yet visible data folder; returns the
        folder and the number of rows written (counted during the write).

        ``cluster_by`` range-partitions and sorts the rows so each file holds
        one contiguous, ascending key range: a lookup of one key touches one
        file and Parquet min/max statistics prune the rest.  ``sort_within``
        only sorts each file (no shuffle), so row groups keep tight ranges.
        """
        path = f"{self.root}/{name}/data-{uuid.uuid4().hex}"
        self._written.append(path)
        if cluster_by:
            df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        elif sort_within:
            df = df.sortWithinPartitions(*sort_within)
        # Observed above any shuffle, so only the writing pass is counted
        # (not the sampling pass of the range partitioning).
        seen = Observation()
        (df.observe(seen, F.count(F.lit(1)).alias("n_rows")).write.mode("errorifexists")
         .parquet(path, compression=self.compression))
        return path, int(seen.get["n_rows"])

    def commit(self, name: str, data: str | list[str], columns: list[tuple[str, str]],
               props: dict | None = None) -> Version:
        n = self._last(name) + 1
        data = [data] if isinstance(data, str) else list(data)
        meta = {"data": data, "columns": [list(c) for c in columns],
                "props": props or {}}
        self.fs.write_text_atomic(f"{self._log(name)}/{n:08d}.json", json.dumps(meta))
        self._committed.add((name, n))
        return Version(n, data, columns, props or {})

    def publish(self, name: str, df: DataFrame, props: dict | None = None,
                cluster_by: list[str] | None = None, check=None,
                sort_within: list[str] | None = None) -> Version:
        """Write ``df`` as the next version; ``check(written_df)`` may raise
        to abort before the version becomes visible."""
        data, n = self.write_data(name, df, cluster_by, sort_within)
        if check is not None:
            check(self.spark.read.schema(df.schema).parquet(data))
        columns = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        return self.commit(name, data, columns, {**(props or {}), "n_rows": n})

    def append(self, name: str, df: DataFrame, props: dict | None = None,
               cluster_by: list[str] | None = None) -> Version:
        """Add rows without rewriting stored ones: the new version lists the
        old data folders plus one folder holding only ``df``."""
        cur = self.current(name)
        if cur is None:
            return self.publish(name, df, props, cluster_by)
        data, n = self.write_data(name, df, cluster_by)
        rows = int(cur.props["n_rows"]) + n if "n_rows" in cur.props else None
        merged = {**cur.props, **(props or {})}
        if rows is not None:
            merged["n_rows"] = rows
        return self.commit(name, cur.data + [data], cur.columns, merged)

    def replace_rows(self, name: str, keys: list[str], gone: DataFrame, fresh: DataFrame, props: dict | None = None,
                     check=None, cluster_by: list[str] | None = None, sort_within: list[str] | None = None) -> Version:
        """Put ``fresh`` in the place of the rows whose ``keys`` equal those of a row of ``gone``.

        Only files that hold such a row are written again; the new version lists the
        others as they are.  ``check(table)`` may raise before the version becomes visible.
        """
        cur = self.current(name)
        held = self.read(name, cur)
        files = set(map(plain_path, held.inputFiles()))
        by_digest: dict[int, set[str]] = {}
        for file in files:
            by_digest.setdefault(crc32(file.rpartition("/")[2].encode()), set()).add(file)
        # Digests of file names only, and only of files with a row to replace.
        found = {r[0] for r in _key_digests(held, keys, F.crc32(F.col("_metadata.file_name").cast("binary")).alias("__file"))
                 .join(_key_digests(gone.select(*(F.col(k).cast(held.schema[k].dataType) for k in keys)), keys),
                       "__key", "left_semi").select("__file").distinct().collect()}
        if not found <= by_digest.keys():
            raise RuntimeError(f"files of {name!r} changed while it was read")
        touched = {file for digest in found for file in by_digest[digest]}
        rewritten = 0
        if touched:
            old = self.read(name, Version(cur.number, sorted(touched), cur.columns))
            rewritten = old.count()
            fresh = (old.join(gone, keys, "left_anti").select(*held.columns)
                     .unionByName(fresh, allowMissingColumns=True).select(*held.columns))
        data, n = self.write_data(name, fresh, cluster_by, sort_within)
        data = [*sorted(files - touched), data]
        if check is not None:
            check(self.read(name, Version(cur.number, data, cur.columns)))
        props = {**cur.props, **(props or {})}
        if "n_rows" in cur.props:
            props["n_rows"] = cur.props["n_rows"] - rewritten + n
        return self.commit(name, data, cur.columns, props)

    def drop_old_versions(self, name: str, keep: int = 1) -> None:
        """Forget all but the last ``keep`` versions, and delete what this store has written
        for them.  Jobs that still read an older version fail."""
        numbers = sorted(int(n[:-5]) for n in self.fs.list_names(self._log(name)) if n.endswith(".json"))
        used = {plain_path(self.fs.qualify(p)) for n in numbers[-keep:] for p in self.version(name, n).data}
        for path in [p for p in self._written if p.startswith(f"{self.root}/{name}/data-")]:
            whole = plain_path(self.fs.qualify(path))
            if whole in used:
                continue
            # Later versions may still use some files of a folder.
            for file in self.fs.list_names(path):
                if f"{whole}/{file}" not in used:
                    self.fs.delete(f"{path}/{file}")
        for n in numbers[:-keep]:
            if (name, n) in self._committed:
                self.fs.delete(f"{self._log(name)}/{n:08d}.json")

    def recluster(self, name: str, cluster_by: list[str]) -> Version:
        """Rewrite the current rows range-separated and sorted by
        ``cluster_by``, keeping columns and properties."""
        cur = self.current(name)
        data, _ = self.write_data(name, self.read(name, cur), cluster_by)
        return self.commit(name, data, cur.columns, cur.props)

    def set_props(self, name: str, **props) -> Version:
        """Commit a new version with the same rows and updated properties."""
        cur = self.current(name)
        return self.commit(name, cur.data, cur.columns, {**cur.props, **props})

    def add_column(self, name: str, column: str, dtype: str) -> Version:
        """ALTER TABLE ADD COLUMN: a metadata-only version whose new, nullable
        column reads NULL for every stored row."""
        cur = self.current(name)
        if any(c == column for c, _ in cur.columns):
            raise ValueError(f"column {column!r} already exists in {name!r}")
        return self.commit(name, cur.data, cur.columns + [(column, dtype)], cur.props)

    def register_view(self, name: str, view: str | None = None) -> None:
        """(Re)point a session view at the table's current version."""
        self.read(name).createOrReplaceTempView(view or name)

    def create_view(self, name: str, relation: str, columns: list[str] | None = None) -> None:
        """(Re)point the catalog view ``relation`` at the table's current version.

        It outlives the session where the catalog does.  All data folders and files are
        one relation, however many they are.  Columns that none of them has read NULL."""
        version = self.current(name)
        folder = plain_path(self.fs.qualify(f"{self.root}/{name}"))
        parts = ",".join(plain_path(self.fs.qualify(p)).removeprefix(f"{folder}/") for p in version.data)
        place = f"parquet.`{folder}/{{{parts}}}`"
        # The view keeps this setting: older files may lack columns.
        merge = "spark.sql.parquet.mergeSchema"
        before = self.spark.conf.get(merge)
        self.spark.conf.set(merge, "true")
        try:
            held = self.spark.table(place).columns
            shown = ", ".join(f"`{c}`" if c in held else f"CAST(NULL AS {t}) AS `{c}`"
                              for c, t in version.columns if columns is None or c in columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW {relation} AS SELECT {shown} FROM {place}")
        finally:
            self.spark.conf.set(merge, before)
