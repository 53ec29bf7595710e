"""Skew-resistant window operators that stay parallel when one key holds many of the rows.

``Window.partitionBy(key)`` sorts each key in a single task. Here a bounded number of rows, sampled
by hash, become split points (*cuts*) that divide their key's sequence into slices, and the window
runs per slice. A key gets cuts in proportion to its row count, regardless of its order values, so
most keys have none and a hot key has many. Results are exact for any choice of cuts:

* the row preceding a slice's first row is the cut itself;
* a running total adds the totals of the earlier slices, of which there are at most two per cut.

Sorting is ascending with nulls last. Rows with the same key and order values share a slice, so
deduplicate first if there may be many exact duplicates. A null key forms a sequence too, but is
never split. Pass only the required columns: Spark disables whole-stage codegen above 100 fields.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    equal_null,
    explode,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from rinkhouse.functions.conditions import flag
from rinkhouse.functions.ordering import nulls_last_key
from rinkhouse.operators.rows import evaluate_once, get_shuffle_partitions, union_all

CUTS_PER_PARTITION = 16
MAX_CUTS = 2**16 - 1
"""Limits every broadcast in this module to about ten megabytes of cuts or slice totals."""
MIN_ROWS_PER_CUT = 256


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    default: object = None,
) -> DataFrame:
    """Add ``previous_NAME`` for each of ``columns``: its value lagged by one row within the key.

    Only a key's first row gets ``default``; a null previous value stays null. Ties in ``order``
    are broken by ``columns``.
    """
    slices = _SlicedSequences(rows, keys, [*order, *columns])
    lag_cols = (
        slices.previous(name, default).alias(f"previous_{name}") for name in columns
    )
    return slices.rows.select(*rows.columns, *lag_cols)


def with_forward_fill(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add ``latest_COLUMN``: the key's last non-null value up to and including the current row."""
    slices = _SlicedSequences(rows, keys, [*order, column])
    non_null_df = slices.rows.filter(isnotnull(column)).withColumn(
        "_value", slices.place
    )
    last_in_slice = last(column, ignorenulls=True).over(slices.so_far)
    latest = coalesce(last_in_slice, col("_carried._value")[column]).alias(
        f"latest_{column}"
    )
    return slices.with_carried(slices.rows, non_null_df, {"_value": F.max}).select(
        *rows.columns, latest
    )


def with_run_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    continues: Callable[[Column, Column], Column] = equal_null,
) -> DataFrame:
    """Add ``run_number``, which numbers each key's consecutive runs from 1 (gaps and islands).

    A new run starts when ``continues(previous value, value)`` is false: by default, when the value
    changes. ``continues`` must not return false for equal values.
    """
    slices = _SlicedSequences(rows, keys, [*order, column])
    is_new_run = ~continues(slices.previous(column, col(column)), col(column))
    flagged_df = slices.rows.withColumn("_value", flag(is_new_run))
    change_count = F.sum("_value").over(slices.so_far) + zeroifnull("_carried._value")
    run_number = (change_count + 1).alias("run_number")
    with_offsets_df = slices.with_carried(flagged_df, flagged_df, {"_value": F.sum})
    return with_offsets_df.select(*rows.columns, run_number)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    minima: Sequence[str] = (),
) -> DataFrame:
    """Add ``preceding_NAME``: a column's sum, maximum or minimum over the key's earlier rows.

    ``order`` must be unique within a key. With no preceding values, the sum is 0 and the maximum
    and minimum are null.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return zeroifnull(left) + zeroifnull(right)

    slices = _SlicedSequences(rows, keys, order)
    preceding_window = slices.window.rowsBetween(Window.unboundedPreceding, -1)
    agg_specs = (
        (sums, F.sum, null_safe_add),
        (maxima, F.max, greatest),
        (minima, F.min, least),
    )
    agg_fns = {name: agg_fn for names, agg_fn, _ in agg_specs for name in names}
    preceding_cols = (
        combine(agg_fn(name).over(preceding_window), col("_carried")[name]).alias(
            f"preceding_{name}"
        )
        for names, agg_fn, combine in agg_specs
        for name in names
    )
    return slices.with_carried(slices.rows, slices.rows, agg_fns).select(
        *rows.columns, *preceding_cols
    )


class _SlicedSequences:
    """Per-key sequences split into slices at sampled cuts.

    ``rows`` has two extra columns: ``_slice``, the number of the key's cuts before the row, and
    ``_cut``, the sort key of the last of those cuts. Both are null for a key without cuts.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(dict.fromkeys(order))
        self.place = nulls_last_key(*self.order)
        sort_cols = [asc_nulls_last(name) for name in self.order]
        self.window = Window.partitionBy(*keys, "_slice").orderBy(sort_cols)
        self.so_far = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self._max_cuts = min(
            get_shuffle_partitions(rows) * CUTS_PER_PARTITION - 1, MAX_CUTS
        )
        self._cuts = self._pick_cuts(rows)
        self.rows = self._assign(rows)

    def previous(self, column: str, default: object) -> Column:
        """Return an order column's value on the preceding row, across slice boundaries."""
        return (
            when(row_number().over(self.window) > 1, lag(column).over(self.window))
            .when(isnotnull("_cut"), col("_cut")[column])
            .otherwise(default)
        )

    def with_carried(
        self,
        rows: DataFrame,
        values_df: DataFrame,
        agg_fns: Mapping[str, Callable[[str], Column]],
    ) -> DataFrame:
        """Add a ``_carried`` struct to sliced rows: ``values_df`` aggregated over all earlier slices."""
        all_slices_df = self._cuts.select(
            *self.keys, explode(sequence(lit(1), size("_cuts"))).alias("_slice")
        )
        slice_window = Window.partitionBy(self.keys).orderBy("_slice")
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = [
            agg_fn(name).over(preceding_window).alias(name)
            for name, agg_fn in agg_fns.items()
        ]
        prefix_df = (
            union_all([values_df.filter(isnotnull("_slice")), all_slices_df])
            .groupBy(*self.keys, "_slice")
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
            .select(*self.keys, "_slice", struct(prefix_aggs).alias("_carried"))
        )
        return rows.join(broadcast(prefix_df), [*self.keys, "_slice"], "left")

    def _pick_cuts(self, rows: DataFrame) -> DataFrame:
        """Sample one row's sort key per hash bucket and collect them into a sorted array per key.

        Sampling depends only on row values, so it is deterministic across task retries. It reads
        every column so that an upstream shuffle is reused by the main pass.
        """
        row_hash = col("_ticket")
        return (
            rows.withColumn("_ticket", evaluate_once(xxhash64(*rows.columns)))
            .filter(pmod(row_hash, lit(MIN_ROWS_PER_CUT)) == 0)
            .groupBy(pmod(F.hash(row_hash), lit(self._max_cuts)))
            .agg(
                F.min(struct(row_hash, *self.keys, self.place.alias("_place"))).alias(
                    "winner"
                )
            )
            .select("winner.*")
            .groupBy(self.keys)
            .agg(sort_array(collect_list("_place")).alias("_cuts"))
        )

    def _assign(self, rows: DataFrame) -> DataFrame:
        search_df = rows.join(broadcast(self._cuts), self.keys, "left")
        search_df = search_df.withColumns({"_place": self.place, "_slice": lit(0)})
        slice_index = col("_slice")
        # Binary search, unrolled into one projection per step. Higher-order array functions do not
        # support codegen, so using them would copy the cuts into every row.
        for step in (2**bit for bit in reversed(range(self._max_cuts.bit_length()))):
            is_after_cut = try_element_at("_cuts", slice_index + step) < col("_place")
            search_df = search_df.withColumn(
                "_slice", slice_index + flag(is_after_cut) * step
            )
        return (
            search_df.withColumn(
                "_slice", evaluate_once(when(isnotnull("_cuts"), slice_index))
            )
            .withColumn("_cut", get("_cuts", slice_index - 1))
            .select(*rows.columns, "_slice", "_cut")
        )
