"""Select, number, replicate and union rows without moving them to a single partition."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
)

from rinkhouse.sources.folders import materialize

COPIES_PER_BLOCK = 100_000

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, a proxy for cluster size."""
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so it is evaluated once. Pass directly to ``withColumn``.

    Predicate pushdown inlines a projection's expressions into the filter, which evaluates them
    again. Spark does not push a filter below a generator whose output the filter references.
    """
    return explode(array(value))


def select_evaluated_once(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns with the same guarantee as `evaluate_once`, even if an explode follows.

    Generated code would otherwise recompute the parent row's columns for each exploded element.
    """
    return rows.select(inline(array(struct(*columns))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_placeholder_rows(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create one row per value, to union with a report's input so that empty groups appear too."""
    return spark.sql("SELECT 1").select(explode(lit(list(values))).alias(column))


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Return the row with the smallest ``order`` for each key.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_struct = struct(*(name for name in rows.columns if name not in keys))
    first_df = rows.groupBy(*keys).agg(min_by(value_struct, order).alias("_first"))
    return first_df.select(*keys, "_first.*").select(*rows.columns)


def numbered(rows: DataFrame, order: str, output_col: str) -> DataFrame:
    """Add a zero-based global row number, ordered by the unique column ``order``.

    The rows are range-partitioned, sorted and materialized; only partition counts are collected.
    """
    sorted_df = rows.repartitionByRange(order).sortWithinPartitions(order)
    indexed_df = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=0
    )
    offset = get(lit(list(offsets)), partition_id)
    return indexed_df.withColumn(
        output_col, offset + col("_id").bitwiseAND(2**_ROW_BITS - 1)
    ).drop("_id")


def repeated(rows: DataFrame, times: Column) -> DataFrame:
    """Replicate each row ``times`` times, spreading large repeat counts across tasks."""
    block_starts = sequence(lit(0), col("_times") - 1, lit(COPIES_PER_BLOCK))
    block_size = least(col("_times") - col("_start"), lit(COPIES_PER_BLOCK))
    # Blocks are tiny until exploded; an explicit partition count stops AQE from coalescing them.
    num_partitions = get_shuffle_partitions(rows)
    return (
        rows.withColumn("_times", times)
        .filter(col("_times") > 0)
        .withColumn("_start", explode(block_starts))
        .repartition(num_partitions, *rows.columns, "_start")
        .withColumn("_copy", explode(sequence(lit(1), block_size)))
        .select(*rows.columns)
    )
