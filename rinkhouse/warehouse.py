"""Access to the named tables in a warehouse directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.schemas import (
    RANGE_PARTITIONED_TABLES,
    RAW_TABLE_SCHEMAS,
    TABLE_SCHEMAS,
    LARGE_ROW_TABLES,
)
from rinkhouse.sources.folders import new_scratch_path
from rinkhouse.sources.ranges import RangePartitionedTable
from rinkhouse.sources.tables import ColumnTypes, Table, repartition_if_small


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``: plain ``NAME.parquet`` files, or directories written by the loads.

    If ``base`` is set, tables are copy-on-write: they start with the base warehouse's data, and
    only new writes go to ``root``.
    """

    spark: SparkSession
    root: str
    base: Warehouse | None = None

    @classmethod
    def empty(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def working_copy(self) -> Warehouse:
        """Create a shallow clone in the scratch directory for testing a load. No files are copied."""
        return Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), base=self
        )

    def table(self, name: str, schema: ColumnTypes | None = None) -> Table:
        base_table = self.base.table(name, schema) if self.base else None
        table_args = (
            self.spark,
            f"{self.root}/{name}",
            schema or TABLE_SCHEMAS.get(name),
            base_table,
        )
        if name in RANGE_PARTITIONED_TABLES:
            return RangePartitionedTable(*table_args, "game_id")
        return Table(*table_args, long_rows=name in LARGE_ROW_TABLES)

    def quarantine(self, name: str, schema: ColumnTypes | None = None) -> Table:
        """Return the quarantine table for rows rejected while loading ``name``."""
        return self.table(f"quarantine/{name}", schema)

    def read(self, name: str, missing_ok: bool = False) -> DataFrame:
        """Read the current snapshot of a table."""
        df = self.table(name).read(missing_ok)
        return repartition_if_small(df) if name in RAW_TABLE_SCHEMAS else df


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the named tables from the warehouse at ``root``, in the given order."""
    return [Warehouse(spark, root).read(name) for name in names]
