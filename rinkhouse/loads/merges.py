"""Load snapshots into the games, teams and seasons tables, each with its own merge policy."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, struct

from rinkhouse.functions.times import timestamp_literal
from rinkhouse.loads.snapshots import (
    GAMES,
    SEASONS,
    TEAMS,
    Feed,
    sightings,
    shred_pages,
)
from rinkhouse.operators.upsert import (
    SkipCondition,
    accepted,
    check_key_conflicts,
    rejected,
    upsert,
    upsert_sequentially,
)
from rinkhouse.session import run_concurrently
from rinkhouse.sources.folders import materialize
from rinkhouse.warehouse import Warehouse

PRESERVED_COLUMNS = ("create_dtm",)

_REPLAY_LOG_SCHEMA = {
    "label": "string",
    "season_id": "bigint",
    "turns": "array<timestamp_ntz>",
    "writes": "int",
}


def same_state(stored: Column, incoming: Column) -> Column:
    """Skip the update if a game's state is unchanged, even if its other fields differ."""
    return stored["game_state_id"] == incoming["game_state_id"]


def same_game(stored: Column, incoming: Column) -> Column:
    """Skip the update only if all fields match.

    Unlike `same_state`, this lets corrections within a state be applied.
    """
    old, new = (
        struct(*(row[f.column] for f in GAMES.fields)) for row in (stored, incoming)
    )
    return old == new


def season_closed(stored: Column, incoming: Column) -> Column:
    """Skip the update if both rows were loaded at or after the season's stored end."""
    season_end = stored["season_end_dtm"]
    return (stored["update_dtm"] >= season_end) & (incoming["update_dtm"] >= season_end)


def merge_games(
    warehouse: Warehouse,
    pages: DataFrame,
    skip_condition: SkipCondition = same_state,
    strict: bool = False,
) -> DataFrame:
    """Merge one snapshot into the games table; return the table with each row's ``action``."""
    return _merge_snapshot(warehouse, GAMES, pages, skip_condition, strict)


def merge_seasons(
    warehouse: Warehouse,
    pages: DataFrame,
    skip_condition: SkipCondition = season_closed,
    strict: bool = False,
) -> DataFrame:
    """Merge one snapshot into the seasons table; return the table with each row's ``action``."""
    return _merge_snapshot(warehouse, SEASONS, pages, skip_condition, strict)


def reload_teams(
    warehouse: Warehouse, pages: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the teams table with one snapshot, without deduplicating, and return it."""
    return warehouse.table(TEAMS.name).replace(shred_pages(pages, TEAMS, strict))


def replay_seasons(
    warehouse: Warehouse, pages: DataFrame, snapshots_per_write: int = 100
) -> DataFrame:
    """Merge the snapshots not yet replayed, oldest first; return the table with its ``writes``.

    Merging a snapshot twice can reopen a season, so a replay log records what each write applied.
    Labels are cleared at the end of a run. Until then, a log entry counts as committed only if the
    table write with the same label completed, which lets an interrupted run resume.
    """
    table = warehouse.table(SEASONS.name).create_if_absent()
    replay_log = warehouse.table(
        "season_replays", _REPLAY_LOG_SCHEMA
    ).create_if_absent()

    def read_committed_entries() -> DataFrame:
        return replay_log.read().filter(
            isnull("label") | col("label").isin(list(table.labels()))
        )

    snapshot_time = col("update_dtm")
    applied_times = (
        read_committed_entries().select(explode("turns").alias("update_dtm")).distinct()
    )
    observations = sightings(shred_pages(pages, SEASONS), SEASONS)
    pending = materialize(
        observations.join(applied_times, "update_dtm", "left_anti"), "seasons"
    )
    while (
        batch_times := pending.select(snapshot_time)
        .distinct()
        .orderBy(snapshot_time)
        .take(snapshots_per_write)
    ):
        in_batch = snapshot_time <= timestamp_literal(batch_times[-1][0])
        merged = upsert_sequentially(
            table.read(),
            pending.filter(in_batch),
            SEASONS.key,
            "update_dtm",
            season_closed,
            PRESERVED_COLUMNS,
        )
        label = f"replay_{uuid.uuid4().hex}"
        replay_log.append(
            merged.filter(isnotnull("turns")).withColumn("label", lit(label))
        )
        table.replace(merged, label)
        pending = pending.filter(~in_batch)

    log_entries = replay_log.replace(
        read_committed_entries().withColumn("label", lit(None))
    )
    write_counts = log_entries.groupBy(SEASONS.key).agg(
        F.sum("writes").cast("int").alias("writes")
    )
    return table.read().join(write_counts, SEASONS.key, "left").fillna(0, ["writes"])


def _merge_snapshot(
    warehouse: Warehouse,
    feed: Feed,
    pages: DataFrame,
    skip_condition: SkipCondition,
    strict: bool,
) -> DataFrame:
    table = warehouse.table(feed.name).create_if_absent()
    incoming = materialize(shred_pages(pages, feed, strict), feed.name)
    checked = materialize(check_key_conflicts(incoming, [feed.key]), "checked-keys")

    def upsert_accepted() -> DataFrame:
        merged = upsert(
            table.read(), accepted(checked), feed.key, skip_condition, PRESERVED_COLUMNS
        )
        with_actions = materialize(merged, "merged")
        table.replace(with_actions)
        return with_actions

    def quarantine_rejected() -> None:
        warehouse.quarantine(feed.name).replace(rejected(incoming, checked, feed.key))

    return run_concurrently(warehouse.spark, upsert_accepted, quarantine_rejected)[0]
