"""Recover the changes that the games merge overwrites or skips from the feed's snapshots.

Snapshots are first deduplicated to at most one observation per game and retrieval, so games that
the feed repeats cannot skew any window or join here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    struct,
    substring_index,
    when,
)

from rinkhouse.functions.conditions import flag
from rinkhouse.functions.json import JsonPath
from rinkhouse.loads.merges import same_state
from rinkhouse.loads.snapshots import GAMES, sightings, shred_pages
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.rows import numbered
from rinkhouse.operators.shred import Field, shred
from rinkhouse.operators.upsert import deduplicate_consistent_keys
from rinkhouse.sources.folders import materialize

_COMPARED_FIELDS = GAMES.fields[1:]


def find_missed_corrections(pages: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row per field where a snapshot differs from a stored game that the merge skips."""
    row = struct(*games.columns)
    stored = col("stored")
    incoming = col("incoming")
    observations = sightings(shred_pages(pages, GAMES), GAMES)
    pairs = games.select("game_id", row.alias("stored")).join(
        observations.select("game_id", row.alias("incoming")), "game_id"
    )
    comparisons = [
        struct(
            lit(field.column).alias("column_name"),
            _field_as_string(stored, field).alias("stored_value"),
            _field_as_string(incoming, field).alias("incoming_value"),
            stored[field.column].eqNullSafe(incoming[field.column]).alias("is_same"),
        )
        for field in _COMPARED_FIELDS
    ]
    compared = pairs.filter(same_state(stored, incoming)).select(
        "game_id", inline(array(*comparisons))
    )
    return compared.filter(~col("is_same")).drop("is_same")


def diff_snapshots(pages: DataFrame) -> DataFrame:
    """Return the games added, removed or changed between consecutive snapshots."""
    # Keep a row for each empty page so that snapshots without games are still compared.
    elements = shred(
        pages, JsonPath("elements"), GAMES.fields, ["retrieve_dtm"], outer=True
    )
    elements = materialize(elements.drop("element_index"), "snapshots")
    snapshot_pairs = materialize(_pair_consecutive_snapshots(elements), "retrievals")
    observations = deduplicate_consistent_keys(elements, ["game_id", "retrieve_dtm"])

    def build_join_side(struct_col: str, time_col: str) -> DataFrame:
        fields = struct(*(field.column for field in _COMPARED_FIELDS))
        games = observations.select(
            "game_id", col("retrieve_dtm").alias(time_col), fields.alias(struct_col)
        )
        return join_lookup(games, snapshot_pairs, time_col)

    before, after = col("before"), col("after")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = when(
        change_kind == "changed", array_join(_changed_columns(before, after), ",")
    )
    join_keys = ["game_id", "retrieve_dtm", "previous_dtm"]
    return (
        build_join_side("before", "previous_dtm")
        .join(build_join_side("after", "retrieve_dtm"), join_keys, "full_outer")
        .filter(~before.eqNullSafe(after))
        .select(
            *join_keys,
            change_kind.alias("change_kind"),
            changed_columns.alias("changed_columns")
        )
    )


def build_state_intervals(pages: DataFrame) -> DataFrame:
    """Build a type 2 history of each game's state.

    Consecutive observations in the same state form one row, valid until the next state change.
    """
    time_window = Window.partitionBy("game_id").orderBy("update_dtm")
    state = col("game_state_id")
    observation = struct(
        col("update_dtm").alias("valid_from"), state, "home_score", "visiting_score"
    )
    versions = (
        sightings(shred_pages(pages, GAMES), GAMES)
        .withColumn("changed", flag(~lag(state).over(time_window).eqNullSafe(state)))
        .withColumn("version", F.sum("changed").over(time_window))
        .groupBy("game_id", "version")
        .agg(F.min(observation).alias("first"), count("*").alias("sightings"))
    )
    version_window = Window.partitionBy("game_id").orderBy("version")
    return versions.select(
        "game_id",
        "first.valid_from",
        lead("first.valid_from").over(version_window).alias("valid_to"),
        "first.game_state_id",
        "first.home_score",
        "first.visiting_score",
        "sightings",
    )


def _pair_consecutive_snapshots(df: DataFrame) -> DataFrame:
    """Pair each ``retrieve_dtm`` with its ``previous_dtm``, omitting the first snapshot."""
    snapshot_times = numbered(
        df.select("retrieve_dtm").distinct(), "retrieve_dtm", "place"
    )
    previous_times = snapshot_times.select(col("place") + 1, "retrieve_dtm").toDF(
        "place", "previous_dtm"
    )
    return snapshot_times.join(previous_times, "place").drop("place")


def _changed_columns(before: Column, after: Column) -> Column:
    names = (field.column for field in _COMPARED_FIELDS)
    changed_names = (
        when(~before[name].eqNullSafe(after[name]), name) for name in names
    )
    return array_compact(array(*changed_names))


def _field_as_string(row: Column, field: Field) -> Column:
    """Cast a field to a string, truncating timestamps to whole seconds."""
    return substring_index(row[field.column].cast("string"), ".", 1)
