"""Deduplicate rows to the latest revision per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct, xxhash64

from rinkhouse.functions.ordering import descending_timestamp_key, nulls_last_key
from rinkhouse.operators.joins import fits_broadcast
from rinkhouse.sources.folders import materialize


def get_latest_revisions(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return the latest row per key by ``timestamp_col``, with the key's row count as ``copies``.

    Null keys compare equal. Ties resolve to the smallest row, so the result does not depend on input
    order. If the hashes of the duplicate keys fit in a broadcast, only their rows are shuffled.
    """
    key_hash = xxhash64(*keys)
    duplicate_hashes_df = (
        df.groupBy(key_hash.alias("_hash")).count().filter(col("count") > 1)
    )
    duplicate_hashes_df = materialize(
        duplicate_hashes_df.select("_hash"), "repeated-keys"
    )
    if not fits_broadcast(duplicate_hashes_df):
        return _resolve_duplicates(df, keys, timestamp_col)
    unique_df, candidates_df = (
        df.join(broadcast(duplicate_hashes_df), key_hash == col("_hash"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.withColumn("copies", lit(1)).union(
        _resolve_duplicates(candidates_df, keys, timestamp_col)
    )


def _resolve_duplicates(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    ranked_row = struct(
        descending_timestamp_key(timestamp_col),
        nulls_last_key(*value_cols).alias("row"),
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(ranked_row).alias("kept"), count("*").alias("copies"))
        .select(*keys, "kept.row.*", "copies")
        .selectExpr(*df.columns, "copies")
    )
