"""Tables that are range-partitioned on an integer key for partial reads and overwrites.

A *patch* is a write with one partition directory for each range that it overwrites::

    play_by_play/00000001-replace/               current, except for ranges 7 and 9
    play_by_play/00000002-patch/id_range=7/      superseded
    play_by_play/00000002-patch/id_range=9/      current
    play_by_play/00000003-append/                superseded: a patch merges all earlier appends
    play_by_play/00000004-patch/id_range=7/      current

Each key belongs to one range and patches commit atomically, so no key is ever partially replaced.
"""

from collections.abc import Callable, Collection
from functools import cache, partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from rinkhouse.sources.folders import Folder
from rinkhouse.sources.tables import (
    APPEND,
    PATCH,
    ColumnTypes,
    Table,
    TableWrite,
    writer_with_success_marker,
)

RANGE_BITS = 8
"""Each range covers 256 consecutive ids."""
MAX_RANGES = 10_000
"""Maximum number of ranges to list. Above this, the table is read or rewritten in full."""
MAX_APPENDS = 8

_RANGE = "id_range"
_NULL_RANGE = 1 << 62
_PUSHED_SPANS = 32
_IN_PATCH_OR_APPEND = rf"/\d+-({PATCH}[^/]*/{_RANGE}=|{APPEND})[^/]*/[^/]*$"


class RangePartitionedTable(Table):
    """A `Table` in which updating a few ``key`` values rewrites only the affected ranges."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        base: Table | None,
        key: str,
    ):
        super().__init__(spark, path, columns, base)
        self.key = key
        self._range = f"coalesce(shiftright(`{key}`, {RANGE_BITS}), {_NULL_RANGE})"
        self._ranges_in = cache(
            lambda patch_path: Folder(spark, patch_path).children(f"{_RANGE}=*")
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows with these keys, pruning the files of other ranges."""
        range_ids = self._ranges_of(keys_df)
        return (
            self.read() if len(range_ids) > MAX_RANGES else self._read_ranges(range_ids)
        )

    def patch(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Apply ``transform`` to the ranges containing the keys in ``keys_df`` and overwrite them.

        The transform must only insert, update or delete rows with those keys.
        """
        history = self.history()
        affected_keys_df = keys_df.select(self.key)
        if append_paths := _get_append_paths_since_patch(history):
            affected_keys_df = affected_keys_df.union(
                self._scan(append_paths).select(self.key)
            )
        range_ids = self._ranges_of(affected_keys_df)
        if len(range_ids | self._patched(history).keys()) > MAX_RANGES:
            self.replace(self._evenly(transform(self.read())), label)
        elif range_ids:
            updated_df = transform(self._read_ranges(range_ids))
            self._write(updated_df, PATCH, label, partial(self._save_ranges, range_ids))

    def absorb_appends(self) -> None:
        """Merge pending appends into their ranges once there are more than `MAX_APPENDS`."""
        if len(_get_append_paths_since_patch(self.history())) > MAX_APPENDS:
            self.patch(self._scan([]), lambda rows: rows)

    def locate(
        self, history: list[TableWrite], range_ids: Collection[int] | None = None
    ) -> tuple[list[str], Column | None]:
        patched_ranges = self._patched(history)
        if not patched_ranges:
            return super().locate(history)
        paths = [
            path
            for range_id, path in patched_ranges.items()
            if range_ids is None or range_id in range_ids
        ]
        paths += _get_append_paths_since_patch(history)
        if not history[0].is_whole or (
            range_ids is not None and all(n in patched_ranges for n in range_ids)
        ):
            return paths, None
        is_patch_or_append = col("_metadata.file_path").rlike(_IN_PATCH_OR_APPEND)
        return [history[0].path, *paths], ~self._is_in(
            patched_ranges
        ) | is_patch_or_append

    def _evenly(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort by key so that Parquet statistics allow data skipping."""
        partitioned_df = rows.repartitionByRange(self.key, xxhash64(*rows.columns))
        return partitioned_df.sortWithinPartitions(self.key)

    def _patched(self, history: list[TableWrite]) -> dict[int, str]:
        """Map each patched range id to its latest partition directory."""
        return {
            int(name.partition("=")[2]): f"{write.path}/{name}"
            for write in history
            if write.mode == PATCH
            for name in self._ranges_in(write.path)
        }

    def _ranges_of(self, keys_df: DataFrame) -> set[int]:
        return {
            row[0]
            for row in keys_df.selectExpr(self._range).distinct().take(MAX_RANGES + 1)
        }

    def _is_in(self, range_ids: Collection[int]) -> Column:
        return expr(f"{self._range} IN ({', '.join(map(str, range_ids))})")

    def _read_ranges(self, range_ids: set[int]) -> DataFrame:
        if not range_ids:
            return self._scan([])
        predicates = [
            f"`{self.key}` BETWEEN {low} AND {high}"
            for low, high in _coalesce_ranges(range_ids)
        ]
        predicates += [f"`{self.key}` IS NULL"] * (_NULL_RANGE in range_ids)
        df = self._scan(*self.locate(self.history(), range_ids))
        return df.filter(" OR ".join(predicates)).filter(self._is_in(range_ids))

    def _save_ranges(self, range_ids: set[int], rows: DataFrame, path: str) -> None:
        # An empty range still needs a partition directory to supersede its previous version.
        for range_id in range_ids:
            Folder(self.spark, f"{path}/{_RANGE}={range_id}").create()
        partitioned_df = rows.withColumn(_RANGE, expr(self._range)).hint(
            "rebalance", _RANGE
        )
        writer_with_success_marker(partitioned_df).mode("append").partitionBy(
            _RANGE
        ).parquet(path)


def _get_append_paths_since_patch(history: list[TableWrite]) -> list[str]:
    last_patch_index = max(
        (i for i, write in enumerate(history) if write.mode == PATCH), default=0
    )
    return [write.path for write in history[last_patch_index:] if write.mode == APPEND]


def _coalesce_ranges(range_ids: set[int]) -> list[tuple[int, int]]:
    """Merge the ranges into a bounded number of key intervals, splitting at the widest gaps.

    These intervals can be pushed down to Parquet, unlike a filter on the computed range id.
    """
    sorted_ids = sorted(range_ids - {_NULL_RANGE})
    widest_gaps = sorted(pairwise(sorted_ids), key=lambda gap: gap[0] - gap[1])[
        : _PUSHED_SPANS - 1
    ]
    bounds = sorted(
        [
            *sorted_ids[:1],
            *(bound for gap in widest_gaps for bound in gap),
            *sorted_ids[-1:],
        ]
    )
    return [
        (first << RANGE_BITS, ((last + 1) << RANGE_BITS) - 1)
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
