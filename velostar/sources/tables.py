"""Committed Parquet tables: atomic replace and append on plain files.

A table is a folder of batch folders, each written by one Spark job::

    <table>/000001-base-<id>/     a full replacement
    <table>/000002-append-<id>/   rows appended after it
    <table>/000003-parts-<id>/    some parts of the table, replaced

Spark's file committer moves a job's files into the batch folder only when
the job commits and then writes ``_SUCCESS``.  Readers take the newest
committed base and every committed append after it, so a batch that was
stopped half-way is never read and never moves a high-water mark.  Writes
never touch a folder that is being read, which makes "replace in full" safe
on storage without a transactional table format.  One writer per table is
assumed.

A table stored in *parts* (:class:`Parts`) keeps the rows of each part, such
as a month, in folders of their own.  Single parts can then be replaced while
the files of all others stay as they are.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pyspark.sql import Column
from pyspark.sql import functions as F

from velostar.session import work_dir

SUCCESS_MARKER = "_SUCCESS"
# Per-batch summary of tracked cursors, written after the batch commits.
MARKS_FILE = "_marks.json"
# Names the parts that a batch replaces; written last, so it also commits the batch.
REPLACED_FILE = "_replaced.json"
# How table files are written.
STORED = {"compression": "zstd"}
# Batch folders that this process has written: the only ones it ever deletes from.
_WRITTEN_HERE: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _encode(value) -> dict | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return {"t": "timestamp", "v": value.isoformat()}
    if isinstance(value, dt.date):
        return {"t": "date", "v": value.isoformat()}
    return {"t": "plain", "v": value}


def _decode(item: dict | None):
    if item is None:
        return None
    if item["t"] == "timestamp":
        return dt.datetime.fromisoformat(item["v"])
    if item["t"] == "date":
        return dt.date.fromisoformat(item["v"])
    return item["v"]


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none when it is absent)."""
    return _list_dirs(spark, path)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def _has_rows(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` itself holds data files or folders of a partitioned table."""
    fs, hpath = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return any(n.startswith("part-") or (n[0] not in "_." and "=" in n) for n in names)


@dataclass(frozen=True)
class Batch:
    seq: int
    kind: str
    name: str


def _parse(name: str) -> Batch | None:
    parts = name.split("-", 2)
    if len(parts) != 3 or not parts[0].isdigit() or parts[1] not in ("base", "append", "parts"):
        return None
    return Batch(int(parts[0]), parts[1], name)


@dataclass(frozen=True)
class Parts:
    """How a table is cut into parts: ``name`` of the folders and ``key`` of a row's part.

    The key is not a column of the table; it names folders only.
    """

    name: str
    key: Column

    @property
    def folder_key(self) -> str:
        return f"_{self.name}"


def month_of(date_column: str) -> Parts:
    """Parts by calendar month; rows without a date are one part."""
    return Parts("month", F.trunc(F.col(date_column), "month"))


class CommittedTable:
    """A table folder written only through committed batches."""

    def __init__(self, spark: SparkSession, path: str, parts: Parts | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.parts = parts

    def _batches(self) -> list[Batch]:
        return sorted(
            (b for b in map(_parse, _list_dirs(self.spark, self.path)) if b is not None),
            key=lambda b: b.seq,
        )

    def _committed(self, batch: Batch) -> bool:
        marker = REPLACED_FILE if batch.kind == "parts" else SUCCESS_MARKER
        return path_exists(self.spark, f"{self.path}/{batch.name}/{marker}")

    def live_batches(self) -> list[str]:
        """Paths of the committed batches that make up the current table."""
        committed = [b for b in self._batches() if self._committed(b)]
        start = max((i for i, b in enumerate(committed) if b.kind == "base"), default=None)
        if start is None:
            return []
        return [f"{self.path}/{b.name}" for b in committed[start:]]

    def exists(self) -> bool:
        return bool(self.live_batches())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The current rows; an absent table reads as empty when a schema is given."""
        paths = self.data_folders()
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no committed table at {self.path}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def _parts_of(self, batch: str) -> list[str]:
        """The folders of the parts that a batch holds."""
        return [n for n in _list_dirs(self.spark, batch) if n.startswith("_") and "=" in n]

    def data_folders(self) -> list[str]:
        """The folders whose files make up the table: batches, or parts of batches not replaced since."""
        folders: list[str] = []
        replaced: set[str] = set()
        for batch in reversed(self.live_batches()):
            parts = self._parts_of(batch)
            if parts:
                folders += [f"{batch}/{p}" for p in parts if p not in replaced]
            elif _has_rows(self.spark, batch):
                folders.append(batch)
            text = read_text(self.spark, f"{batch}/{REPLACED_FILE}")
            replaced |= set(json.loads(text)) if text else set()
        return folders[::-1]

    def _part_folder(self, value) -> str:
        return f"{self.parts.folder_key}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def in_parts(self) -> bool:
        """True when every row lies in the folder of its part."""
        return all(f.rsplit("/", 1)[1].startswith(f"{self.parts.folder_key}=") for f in self.data_folders())

    def read_parts(self, values: list) -> DataFrame:
        """The rows of some parts; only their files are listed and read."""
        if not self.in_parts():
            keys = [str(v) for v in values if v is not None]
            return self.read().where(F.coalesce(self.parts.key.cast("string").isin(keys), F.lit(None in values)))
        wanted = {self._part_folder(v) for v in values}
        folders = [f for f in self.data_folders() if f.rsplit("/", 1)[1] in wanted]
        return self.spark.read.parquet(*folders) if folders else self.read().limit(0)

    def purge(self) -> list[str]:
        """Delete replaced batches and parts, so that no older copy of their rows stays.

        Only what this process wrote is deleted; the folders of others are
        returned, for their owner to remove.
        """
        live, data, left = set(self.live_batches()), set(self.data_folders()), []
        for name in (b.name for b in self._batches()):
            batch = f"{self.path}/{name}"
            for folder in [f"{batch}/{p}" for p in self._parts_of(batch)] if batch in live else [batch]:
                if folder in data or folder in live:
                    continue
                if batch in _WRITTEN_HERE:
                    fs, old = _fs(self.spark, folder)
                    fs.delete(old, True)
                else:
                    left.append(folder)
        return left

    def replace_parts(self, df: DataFrame, values: list) -> None:
        """Replace the parts with these keys by the rows of ``df``; all other parts keep their files.

        A part may lose all its rows or be new.  A table that isn't stored in
        parts yet is first stored anew as a whole.
        """
        if not self.in_parts():
            self.replace(self.read())
        folder = self._write(df, "parts", None)
        write_text(self.spark, f"{folder}/{REPLACED_FILE}", json.dumps([self._part_folder(v) for v in values]))

    def _next_folder(self, kind: str) -> str:
        batches = self._batches()
        seq = (batches[-1].seq + 1) if batches else 1
        return f"{self.path}/{seq:06d}-{kind}-{uuid.uuid4().hex[:8]}"

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Replace the table in full with ``df``; returns the batch folder."""
        return self._write(df, "base", partition_by)

    def append(self, df: DataFrame, partition_by: list[str] | None = None,
               track: tuple[str, ...] = ()) -> str:
        """Append ``df``; the first write of an absent table becomes its base.

        For each column in ``track`` the batch's greatest value is recorded
        next to it, so :meth:`greatest` reads a high-water mark without
        scanning the table.  The maxima are read from the new batch alone.
        (Spark's ``observe`` would save that read, but a session that has
        used an observation can fail to serialize later ML tasks.)
        A tracked append that turns out to hold no rows takes its batch back.
        """
        kind = "append" if self.exists() else "base"
        folder = self._write(df, kind, partition_by)
        if track and not self._record_marks(folder, track) and kind == "append":
            fs, written = _fs(self.spark, folder)
            fs.delete(written, True)
        return folder

    def _record_marks(self, folder: str, track: tuple[str, ...]) -> int:
        """Write the batch's greatest values beside it; returns its number of rows."""
        row = self.spark.read.parquet(folder).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.max(c).alias(c) for c in track]).first()
        write_text(self.spark, f"{folder}/{MARKS_FILE}",
                    json.dumps({c: _encode(row[c]) for c in track}))
        return row["_rows"]

    def greatest(self, column: str):
        """The greatest ``column`` over the table; None when empty or absent.

        Batches that recorded the column answer from their marks file; any
        other batch (for example one written before marks were tracked, or
        stopped between commit and record) is scanned.
        """
        best = None
        unscanned = []
        for folder in self.live_batches():
            text = read_text(self.spark, f"{folder}/{MARKS_FILE}")
            marks = json.loads(text) if text else {}
            if column in marks:
                value = _decode(marks[column])
                if value is not None and (best is None or value > best):
                    best = value
            else:
                unscanned.append(folder)
        if unscanned:
            value = self.spark.read.parquet(*unscanned).agg(F.max(column)).first()[0]
            if value is not None and (best is None or value > best):
                best = value
        return best

    def has_token(self, token: str) -> bool:
        """True when a committed batch was written under ``token``."""
        return any(b.name.endswith(f"-{token}") and self._committed(b) for b in self._batches())

    def append_once(self, df: DataFrame, token: str) -> bool:
        """Append ``df`` unless a batch under ``token`` is already committed.

        Streaming sinks pass the micro-batch id, so a batch replayed after a
        restart is written at most once.
        """
        if self.has_token(token):
            return False
        kind = "append" if self.exists() else "base"
        batches = self._batches()
        seq = (batches[-1].seq + 1) if batches else 1
        df.write.mode("errorifexists").parquet(f"{self.path}/{seq:06d}-{kind}-{token}")
        return True

    def write_uncommitted(self, df: DataFrame) -> str:
        """Write a batch's files without committing it, as a writer stopped
        between writing and committing leaves them.  Readers ignore it; used
        by recovery drills."""
        folder = self._next_folder("append")
        (df.write.mode("errorifexists")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
         .parquet(folder))
        return folder

    def _write(self, df: DataFrame, kind: str, partition_by: list[str] | None) -> str:
        folder = self._next_folder(kind)
        _WRITTEN_HERE.add(folder)
        if self.parts and not partition_by:
            # Each task writes its own rows of every part: a few more files, but no shuffle of whole rows.
            key = self.parts.folder_key
            df.withColumn(key, self.parts.key).write.mode("errorifexists").options(**STORED).partitionBy(key).parquet(folder)
            if not self._parts_of(folder) and kind != "parts":
                # Without rows there is no part, so an empty file keeps the columns.
                df.limit(0).write.mode("append").parquet(folder)
            return folder
        writer = df.write.mode("errorifexists").options(**STORED)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``name``.

    A view over a path-based table keeps the file listing it was created
    with, so publish it again after new batches commit.
    """
    df.createOrReplaceTempView(name)
    return df


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the shared work folder and read back, for results that
    several later steps read: each reads its columns from files instead of
    repeating the work."""
    return publish_table(df.sparkSession, df, work_dir(df.sparkSession, job))


def publish_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a committed table replaced in full and read it back."""
    table = CommittedTable(spark, path)
    table.replace(df)
    return table.read()
