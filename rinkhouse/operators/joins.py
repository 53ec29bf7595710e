"""Skew-tolerant many-to-one joins against lookup tables with one row per key.

Adaptive query execution splits skewed partitions only in the simplest plans: not when one side is
an aggregate, below a union or in a streaming query. These joins do not rely on it.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from rinkhouse.operators.rows import get_shuffle_partitions
from rinkhouse.sources.tables import estimate_size_bytes

SALTS_PER_PARTITION = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows' estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name
        for n in count()
        if (name := f"_{base_name}{n or ''}") not in existing_names
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    key_counts: DataFrame | None = None,
    salt_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Run a skew-tolerant ``df.join(lookup, on, how)``: inner, left, left_semi or left_anti.

    A small lookup is broadcast. Otherwise each hot key's rows are salted by hashing ``salt_by``
    (all columns by default), and its lookup row is replicated once per salt. Detecting hot keys
    scans ``df``; pass ``skewed_like`` to scan a cheaper DataFrame with the same key distribution,
    or ``key_counts`` with each key's ``count`` to skip the scan. Filter and select before the join,
    not after.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    keys = [on] if isinstance(on, str) else on
    if key_counts is None:
        key_counts = (df if skewed_like is None else skewed_like).groupBy(keys).count()
    hot_key_column, num_salts_column, salt_column = (
        unique_column_name(name, df, lookup) for name in ("hot_key", "salts", "salt")
    )
    hot_keys = broadcast(
        _find_hot_keys(key_counts, keys).toDF(hot_key_column, num_salts_column)
    )
    is_hot_key = struct(*keys) == col(hot_key_column)
    num_salts = coalesce(num_salts_column, lit(1))
    row_salt = pmod(
        F.hash(*_row_identity_columns(df), *(salt_by or df.columns)), num_salts
    )
    salted_df = (
        df.join(hot_keys, is_hot_key, "left")
        .withColumn(salt_column, row_salt)
        .drop(hot_key_column, num_salts_column)
    )
    # Select the generator's input column first. Spark drops it by position, and that position is
    # wrong if nested column pruning has split a preceding struct into several fields.
    lookup_with_counts = lookup.join(hot_keys, is_hot_key, "left").select(
        num_salts_column, *lookup.columns
    )
    replicated_lookup = lookup_with_counts.select(
        *lookup.columns, explode(sequence(lit(0), num_salts - 1)).alias(salt_column)
    )
    return salted_df.join(replicated_lookup, [*keys, salt_column], how).drop(
        salt_column
    )


def filter_to_key_range(history: DataFrame, recent: DataFrame, key: str) -> DataFrame:
    """Filter ``history`` to rows whose integer key is within the min/max key range of ``recent``.

    Recent ids tend to be clustered, so this lets the scan skip most old files.
    """
    min_key, max_key = recent.agg(F.min(key), F.max(key)).first()
    return history.filter(col(key).between(min_key, max_key))


def semi_join_in_key_range(
    history: DataFrame, recent: DataFrame, key: str
) -> DataFrame:
    """Semi join ``history`` to ``recent``, pruning the scan with `filter_to_key_range`."""
    recent_keys = recent.select(key).distinct()
    return join_lookup(
        filter_to_key_range(history, recent, key), recent_keys, key, "left_semi"
    )


def _find_hot_keys(key_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys, including nulls, with enough rows to need more than one salt.

    The number of hot keys is less than `SALTS_PER_PARTITION` times the shuffle partition count.
    """
    row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    num_salts = ceil(
        row_fraction * get_shuffle_partitions(key_counts) * SALTS_PER_PARTITION
    ).alias("_salts")
    return key_counts.select(struct(*keys).alias("_hot_key"), num_salts).filter(
        col("_salts") > 1
    )


def _row_identity_columns(df: DataFrame) -> list[Column]:
    """Return columns that distinguish duplicate rows and, unlike random values, are retry-stable."""
    try:
        row_index = df.metadataColumn("_metadata")["row_index"]
        df.select(row_index)
    except AnalysisException:
        # The row index is only available on DataFrames read directly from Parquet.
        return [spark_partition_id()]
    return [spark_partition_id(), row_index]
