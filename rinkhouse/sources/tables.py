"""Parquet tables with atomic writes, so an interrupted job cannot corrupt them.

A plain Parquet overwrite deletes the directory first, and an append exposes files one at a time.
Instead, each write goes to a new numbered subdirectory and is visible only once it is committed
with Spark's ``_SUCCESS`` marker::

    games/00000001-replace/            superseded
    games/00000002-compact/            current; the same rows as before, in fewer files
    games/00000003-append-batch_7/     current; the label makes the write idempotent
    games/00000004-unfinished/         interrupted, ignored

A write is renamed to its final path only when complete, so a running stream sees all of it or none.
Nothing is ever deleted, so a DataFrame read before a write keeps its snapshot of the table.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkhouse.sources.folders import SMALL_ROW_GROUP_OPTIONS, Folder

ColumnTypes = dict[str, str]
"""Column names and their Spark types, in table order."""

REPLACE = "replace"
COMPACT = "compact"
APPEND = "append"
PATCH = "patch"

_STAGING_DIR = "unfinished"
_WRITE_NUMBER_DIGITS = 8
_MARK_SUCCESS_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Spark assigns each scan task at least 4 MiB of files, which is roughly 50 MiB of JSON to parse.
_MIN_SCAN_TASK_BYTES = 4 << 20
_MIN_REPARTITION_BYTES = 256 << 10


def to_ddl(columns: ColumnTypes) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def conform_to_schema(df: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Select the declared columns in order and cast them to their types. Fails if any is missing."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: ColumnTypes
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition raw JSON across all cores if the input is too small for the scan to use them.

    The first column must uniquely identify each row. Larger inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        _MIN_REPARTITION_BYTES
        < estimate_size_bytes(df)
        < num_cores * _MIN_SCAN_TASK_BYTES // 2
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def fingerprint_inputs(df: DataFrame) -> str:
    """Hash the input file paths into a stable label for writes derived from this DataFrame."""
    return hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()[:16]


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker regardless of the session config."""
    return df.write.option(_MARK_SUCCESS_CONFIG_KEY, "true")


class TableWrite(NamedTuple):
    """A single write to a table, stored as a numbered subdirectory."""

    path: str
    number: int
    mode: str
    label: str | None = None

    @property
    def is_whole(self) -> bool:
        """Whether this write is a full snapshot that supersedes all earlier writes."""
        return self.mode in (REPLACE, COMPACT)


class Table:
    """A Parquet table stored at ``path``, conformed to the ``columns`` schema if one is given.

    Until it is first replaced, it inherits the rows of ``base``, or of a plain Parquet file or
    directory named ``path.parquet``. Neither is ever modified. Set ``long_rows`` if each row
    contains a full document.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes | None = None,
        base: Table | None = None,
        long_rows: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._base = base
        self._options = SMALL_ROW_GROUP_OPTIONS if long_rows else {}
        self._folder = Folder(spark, path)
        self._plain = Folder(spark, f"{path}.parquet")
        self._known_complete: set[TableWrite] = set()

    def exists(self) -> bool:
        base_exists = self._base.exists() if self._base else self._plain.exists()
        return base_exists or self._folder.exists()

    def create_if_absent(self) -> Table:
        """Create an empty table if it does not exist. Existing rows are preserved."""
        self._folder.create()
        return self

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Read the current snapshot. With ``missing_ok``, a missing table with a schema is empty."""
        paths, is_current = self.locate(self.history())
        if paths or (self.columns and (missing_ok or self.exists())):
            return self._scan(paths, is_current)
        raise FileNotFoundError(f"There is no table at {self.path}.")

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may derive from it, and return the written rows."""
        return self._write(df, REPLACE, label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` atomically and return the written rows."""
        return self._write(df, APPEND, label)

    def truncate(self) -> None:
        self.replace(self.read().limit(0))

    def compact(self) -> None:
        """Compact many small writes into one unpartitioned directory of evenly sized files."""
        self._write(self._evenly(self.read()), COMPACT, None)

    def labels(self) -> dict[str, str]:
        """Map the label of each committed, labelled write to its path."""
        return {
            w.label: w.path for w in self.writes() if w.label and self.is_complete(w)
        }

    def path_of(self, label: str) -> str | None:
        """Return the path of the committed write with this label, or None if there is none."""
        matching_writes = (write for write in self.writes() if write.label == label)
        return next(
            (write.path for write in matching_writes if self.is_complete(write)), None
        )

    def current_paths(self) -> list[str]:
        """Return the Parquet paths that make up the current snapshot."""
        return self.locate(self.history())[0]

    def unused_paths(self) -> list[str]:
        """List superseded and uncommitted writes, safe to delete once jobs and streams catch up."""
        relative_paths = (
            path.removeprefix(f"{self.path}/") for path in self.current_paths()
        )
        current_dirs = {path.partition("/")[0] for path in relative_paths}
        return [
            f"{self.path}/{name}"
            for name in self._folder.children()
            if name not in current_dirs
        ]

    def writes(self) -> list[TableWrite]:
        """Return all writes in order, using a single directory listing and opening none of them."""
        dir_names = self._folder.children(f"{'[0-9]' * _WRITE_NUMBER_DIGITS}-*")
        parsed_names = ((name, *name.split("-", 2)) for name in dir_names)
        all_writes = [
            TableWrite(f"{self.path}/{name}", int(number), *rest)
            for name, number, *rest in parsed_names
        ]
        # Object stores rename file by file, so an interrupted write can exist under both names.
        uncommitted_numbers = {
            write.number for write in all_writes if write.mode == _STAGING_DIR
        }
        return [
            w
            for w in all_writes
            if w.mode == _STAGING_DIR or w.number not in uncommitted_numbers
        ]

    def is_complete(self, write: TableWrite) -> bool:
        """Return whether a write is committed. Commits are immutable, so True results are cached."""
        if write not in self._known_complete and write.mode != _STAGING_DIR:
            if self._folder.holds(f"{write.path.rpartition('/')[2]}/_SUCCESS"):
                self._known_complete.add(write)
        return write in self._known_complete

    def history(self, max_write_number: int | None = None) -> list[TableWrite]:
        """Return the last full snapshot and later committed writes, without opening earlier ones."""
        committed: list[TableWrite] = []
        for write in reversed(self.writes()):
            if (
                max_write_number is None or write.number <= max_write_number
            ) and self.is_complete(write):
                committed.insert(0, write)
                if write.is_whole:
                    return committed
        if self._base:
            return self._base.history() + committed
        return (
            [TableWrite(self._plain.path, 0, REPLACE), *committed]
            if self._plain.exists()
            else committed
        )

    def locate(self, history: list[TableWrite]) -> tuple[list[str], Column | None]:
        """Return the paths to scan for ``history`` and, if needed, a filter for the current rows."""
        return [write.path for write in history], None

    def future_patterns(self, *modes: str) -> list[str]:
        """Return glob patterns that match future writes with the given modes."""
        write_numbers = (
            write.number for write in self.writes() if write.mode != _STAGING_DIR
        )
        latest = f"{max(write_numbers, default=0):0{_WRITE_NUMBER_DIGITS}d}"
        prefixes = [
            f"{latest[:i]}[{int(digit) + 1}-9]"
            for i, digit in enumerate(latest)
            if digit < "9"
        ]
        return [
            f"{self.path}/{prefix}{'?' * (_WRITE_NUMBER_DIGITS - 1 - prefix.index('['))}-{mode}*"
            for prefix in prefixes
            for mode in modes
        ]

    def _evenly(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance")

    def _scan(self, paths: list[str], is_current: Column | None = None) -> DataFrame:
        if not self.columns:
            return self.spark.read.parquet(*paths, mergeSchema=True)
        if not paths:
            return create_local_df(self.spark, [], self.columns)
        df = self.spark.read.schema(to_ddl(self.columns)).parquet(*paths)
        return df if is_current is None else df.where(is_current)

    def _save(self, df: DataFrame, path: str) -> None:
        writer_with_success_marker(df).options(**self._options).parquet(path)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str | None,
        save_fn: Callable[[DataFrame, str], None] | None = None,
    ) -> DataFrame:
        if self.columns:
            df = conform_to_schema(df, self.columns)
        path = label and self.path_of(label)
        if not path:
            next_number = max((write.number for write in self.writes()), default=0) + 1
            path_prefix = f"{self.path}/{next_number:0{_WRITE_NUMBER_DIGITS}d}"
            path = "-".join(filter(None, [path_prefix, mode, label]))
            (save_fn or self._save)(df, f"{path_prefix}-{_STAGING_DIR}")
            Folder(self.spark, f"{path_prefix}-{_STAGING_DIR}").move_to(path)
        return self.spark.read.schema(df.schema).parquet(path)
