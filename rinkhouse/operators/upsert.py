"""Validate source keys and upsert source rows into a target table."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from rinkhouse.functions.conditions import all_not_null, flag
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.rows import evaluate_once

SkipCondition = Callable[[Column, Column], Column]
"""Predicate on the target and source row structs; true leaves the target row unchanged."""


def check_key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per non-null key, with ``in_conflict`` set if the key's rows differ.

    Rows differ if any column has two distinct values, or both a value and a null. The check is a
    single aggregation, so a hot key is reduced to one row per task before the shuffle. The non-key
    columns of a conflicting key are not meaningful.
    """

    def has_conflict(name: str) -> Column:
        differs = (F.min(name) != F.max(name)) | (count(name) < count("*"))
        return (count(name) > 0) & differs

    value_cols = [name for name in df.columns if name not in keys]
    in_conflict = reduce(or_, map(has_conflict, value_cols), lit(False))
    return (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            in_conflict.alias("in_conflict"),
            *(F.min(name).alias(name) for name in value_cols)
        )
        .select(*df.columns, "in_conflict")
    )


def accepted(checked_df: DataFrame) -> DataFrame:
    """Filter the output of `check_key_conflicts` to keys without conflicts."""
    return checked_df.filter(~col("in_conflict")).drop("in_conflict")


def rejected(df: DataFrame, checked_df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a null or conflicting key, along with the rejection ``reason``."""
    conflicting_df = join_lookup(
        df, checked_df.filter("in_conflict").select(key), key, "left_semi"
    )
    rejected_df = df.filter(isnull(key)).unionByName(conflicting_df)
    return rejected_df.withColumn(
        "reason", when(isnull(key), "no_key").otherwise("conflict")
    )


def deduplicate_consistent_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key, dropping null keys and keys with conflicting rows."""
    return accepted(check_key_conflicts(df, keys))


def find_pending_upserts(
    target_df: DataFrame, source_df: DataFrame, key: str, should_skip: SkipCondition
) -> DataFrame:
    """Dry-run an upsert: return the source rows that are not skipped, without validating keys."""
    lookup_df = target_df.select(key, struct(*target_df.columns).alias("_old"))
    is_skipped = should_skip(col("_old"), struct(*source_df.columns)) & isnotnull(
        "_old"
    )
    joined_df = join_lookup(source_df, lookup_df, key, "left")
    return joined_df.filter(flag(is_skipped) == 0).select(*source_df.columns)


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    should_skip: SkipCondition,
    preserve_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the merged target table with each row's ``action``: inserted, updated or kept.

    Unless ``should_skip`` is true (null counts as false), a matched row is overwritten in all
    columns except ``preserve_cols``, even by nulls. Rows are never deleted. Keys must be unique
    and non-null on both sides, so the single join has no skew.
    """
    row = struct(*target_df.columns)
    old, new = col("_old"), col("_new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull() | should_skip(old, new), "kept")
        .otherwise("updated")
    )
    merged_row = when(col("action") == "kept", old).otherwise(
        _build_upserted_row(old, new, preserve_cols)
    )
    return (
        target_df.select(key, row.alias("_old"))
        .join(source_df.select(key, row.alias("_new")), key, "full_outer")
        .withColumn("action", action)
        .withColumn("_merged", evaluate_once(merged_row))
        .select("_merged.*", "action")
    )


def upsert_sequentially(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    batch_col: str,
    should_skip: SkipCondition,
    preserve_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply the equivalent of one `upsert` per ascending ``batch_col`` value, using a single join.

    ``writes`` counts the batches that inserted or updated a row, and ``turns`` lists all batches
    containing its key. A key may have at most one source row per batch, which bounds the array
    aggregated per key.
    """

    def apply_update(state: Column, update: Column) -> Column:
        old, new = state["row"], update["row"]
        updated_state = struct(
            _build_upserted_row(old, new, preserve_cols).alias("row"),
            (state["writes"] + 1).alias("writes"),
        )
        return when(old.isNotNull() & should_skip(old, new), state).otherwise(
            updated_state
        )

    row = struct(*target_df.columns).alias("row")
    sorted_updates = sort_array(collect_list(struct(col(batch_col).alias("turn"), row)))
    updates_df = source_df.groupBy(key).agg(sorted_updates.alias("queue"))
    initial_state = struct("row", lit(0).alias("writes"))
    return (
        target_df.select(key, row)
        .join(updates_df, key, "full_outer")
        .withColumn(
            "state",
            evaluate_once(
                coalesce(aggregate("queue", initial_state, apply_update), initial_state)
            ),
        )
        .select("state.row.*", "state.writes", col("queue.turn").alias("turns"))
    )


def _build_upserted_row(
    old: Column, new: Column, preserve_cols: Sequence[str]
) -> Column:
    upserted_row = new
    for name in preserve_cols:
        upserted_row = upserted_row.withField(
            name, when(old.isNull(), new[name]).otherwise(old[name])
        )
    return upserted_row
