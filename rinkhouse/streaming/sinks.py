"""An upsert sink for streaming aggregates whose write cost scales with the changed rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rinkhouse.operators.rows import first_per_key
from rinkhouse.sources.tables import ColumnTypes, Table
from rinkhouse.streaming.runner import MicroBatch
from rinkhouse.warehouse import Warehouse


@dataclass(frozen=True)
class UpsertSink:
    """A merge-on-read table in which each key resolves to its row from the latest micro-batch.

    Updated rows are appended. The table is compacted to drop superseded rows only after
    ``max_parts`` appends.
    """

    name: str
    key: str
    columns: ColumnTypes
    max_parts: int = 20

    def write(self, warehouse: Warehouse, batch: MicroBatch) -> None:
        table = self._table(warehouse)
        if table.path_of(batch.label):
            # Force evaluation on replay: Spark commits aggregation state only for a computed batch.
            batch.rows.write.format("noop").mode("append").save()
        table.append(
            batch.rows.withColumn("micro_batch", lit(batch.number)), batch.label
        )
        if len(table.current_paths()) > self.max_parts:
            table.replace(self._current(table))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self._table(warehouse)).drop("micro_batch")

    def _table(self, warehouse: Warehouse) -> Table:
        schema = self.columns | {"micro_batch": "bigint"}
        return warehouse.table(self.name, schema).create_if_absent()

    def _current(self, table: Table) -> DataFrame:
        return first_per_key(table.read(), [self.key], -col("micro_batch"))
