"""Read Parquet files or a table as a stream and process its micro-batches with ``foreachBatch``.

Spark replays an interrupted micro-batch on restart. Jobs therefore tag every table write with
the batch's `MicroBatch.label`, which makes the write idempotent. A stream's checkpoint is stored
in the warehouse alongside its tables, and the two must be kept in sync.

No job sets a watermark: the feeds deliver data months late, and late rows must still be counted.
"""

from collections.abc import Callable
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rinkhouse.schemas import TABLE_SCHEMAS
from rinkhouse.sources.folders import Folder
from rinkhouse.sources.tables import APPEND, PATCH, REPLACE, ColumnTypes, Table, to_ddl
from rinkhouse.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    rows: DataFrame
    number: int
    label: str


class TableRewrittenError(RuntimeError):
    """Raised when rows that a stream has already emitted, and cannot retract, are overwritten."""


@dataclass(frozen=True)
class TableStreamSource:
    """Streams a table's snapshot as of the stream's first start, followed by all later appends.

    Compactions add no rows and are skipped. Overwriting rows fails the stream permanently.
    """

    table: Table
    files_per_batch: int | None = None

    def origin(self, checkpoint_dir: str) -> int:
        """Return the table version at the stream's first start, persisting it in the checkpoint."""
        spark = self.table.spark
        if saved_versions := Folder(spark, f"{checkpoint_dir}/origin").children():
            return int(saved_versions[0])
        completed_writes = filter(self.table.is_complete, reversed(self.table.writes()))
        version = next((write.number for write in completed_writes), 0)
        Folder(spark, f"{checkpoint_dir}/origin/{version}").create()
        return version

    def read(self, start_version: int) -> DataFrame:
        self.check(start_version)
        # If the starting version has been vacuumed, do not fall back to older files.
        is_vacuumed = start_version and all(
            write.number != start_version for write in self.table.writes()
        )
        paths, is_current = self.table.locate(
            [] if is_vacuumed else self.table.history(start_version)
        )
        # Match future rewrites too, so that they trigger a micro-batch that raises the error.
        paths += self.table.future_patterns(APPEND, REPLACE, PATCH)
        later_writes = (
            write for write in self.table.writes() if write.number > start_version
        )
        paths += [
            w.path
            for w in later_writes
            if w.mode == APPEND and self.table.is_complete(w)
        ]
        df = _files(self.table.spark, paths, self.table.columns, self.files_per_batch)
        return df if is_current is None else df.filter(is_current)

    def check(self, start_version: int) -> None:
        for write in self.table.writes():
            is_rewrite = write.number > start_version and write.mode in (REPLACE, PATCH)
            if is_rewrite and self.table.is_complete(write):
                raise TableRewrittenError(
                    f"{write.path} replaced rows that the stream has read. "
                    "Start the stream afresh, into new tables."
                )


StreamSource = DataFrame | TableStreamSource


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet file or directory at ``path`` using the schema of ``table_name``."""
    return _files(spark, [path.rstrip("/")], TABLE_SCHEMAS[table_name], files_per_batch)


def stream_table(
    warehouse: Warehouse, table_name: str, files_per_batch: int | None = None
) -> TableStreamSource:
    """Return a streaming source for a warehouse table."""
    if not warehouse.table(table_name).exists():
        raise FileNotFoundError(f"There is no table {table_name} in {warehouse.root}.")
    return TableStreamSource(warehouse.table(table_name), files_per_batch)


def start(
    warehouse: Warehouse,
    name: str,
    source: StreamSource,
    process_batch: Callable[[MicroBatch], object],
    every: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start or resume stream ``name``, passing ``transform``'s new or updated rows to ``process_batch``.

    ``every`` is the trigger interval, such as "1 minute". If it is omitted, the query processes
    all available data and stops.
    """
    checkpoint_dir = f"{warehouse.root}/streams/{name}"
    start_version = (
        source.origin(checkpoint_dir) if isinstance(source, TableStreamSource) else None
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if start_version is not None:
            source.check(start_version)
        process_batch(MicroBatch(batch_df, batch_id, f"{name}_{batch_id}"))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        transform(source if start_version is None else source.read(start_version))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start()
    )


def _files(
    spark: SparkSession,
    paths: list[str],
    schema: ColumnTypes,
    files_per_batch: int | None,
) -> DataFrame:
    # The file source accepts a single file, or multiple directories, only as a glob pattern.
    base_dir = "".join(commonprefix(paths).rpartition("/")[:2])
    relative_paths = ",".join(path.removeprefix(base_dir) for path in paths)
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{base_dir}{{{relative_paths}}}")
