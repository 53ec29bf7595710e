"""Load plans: snapshot ingestion, backlog and backfill, JSON shredding, and warehouse refresh."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, octet_length

from rinkhouse.analytics import first_to_n, game_logs, players
from rinkhouse.loads import (
    auto_shred,
    backlog,
    documents,
    export,
    history,
    merges,
    plays,
)
from rinkhouse.loads.backfill import DOCUMENT_URL, Backfill, classify_responses
from rinkhouse.loads.backlog import BATCH_SIZE
from rinkhouse.loads.refresh import refresh
from rinkhouse.loads.snapshots import (
    GAMES,
    SEASONS,
    get_latest_pages,
    shred_pages,
    parse_valid_pages,
)
from rinkhouse.schemas import FINISHED_STATE_ID, LEAGUE_GAME_TYPES, is_finished
from rinkhouse.sources.fetch import fetch_with_retries
from rinkhouse.sources.transports import RecordedTransport
from rinkhouse.warehouse import Warehouse, read_tables


def shred_games(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Shred the latest games snapshot into typed rows without filtering or deduplicating."""
    return shred_pages(
        get_latest_pages(Warehouse(spark, data_dir).read("game_feed")), GAMES, strict
    )


def shred_seasons(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Shred the latest seasons snapshot into typed rows without filtering or deduplicating."""
    return shred_pages(
        get_latest_pages(Warehouse(spark, data_dir).read("season_feed")),
        SEASONS,
        strict,
    )


def merge_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot into the games table, applying only new games and state changes."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return merges.merge_games(warehouse, get_latest_pages(warehouse.read("game_feed")))


def merge_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot into the seasons table, leaving closed seasons unchanged."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return merges.merge_seasons(
        warehouse, get_latest_pages(warehouse.read("season_feed"))
    )


def reload_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the teams table with the latest snapshot."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return merges.reload_teams(warehouse, get_latest_pages(warehouse.read("team_feed")))


def replay_season_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every seasons snapshot in order to catch up after an outage."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return merges.replay_seasons(
        warehouse, parse_valid_pages(warehouse.read("season_feed"))
    )


def game_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of the games added, removed and changed in each feed snapshot."""
    return history.diff_snapshots(
        parse_valid_pages(Warehouse(spark, data_dir).read("game_feed"))
    )


def game_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity interval of each game state, preserving history the merge overwrites."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    intervals_df = history.build_state_intervals(
        parse_valid_pages(warehouse.read("game_feed"))
    )
    return warehouse.table("game_state_history").replace(intervals_df)


def backlog_count(
    spark: SparkSession,
    data_dir: str,
    game_types: Sequence[int] = LEAGUE_GAME_TYPES,
    state: int = FINISHED_STATE_ID,
) -> DataFrame:
    """Count finished games that have no staged document."""
    pending_df = backlog.find_unstaged_games(
        Warehouse(spark, data_dir), game_types, state
    )
    return pending_df.agg(count("*").alias("pending_games"))


def backlog_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finished games that have neither a staged document nor curated plays."""
    warehouse = Warehouse(spark, data_dir)
    staged_df = documents.get_staged_game_ids(
        warehouse.read("staged_documents", missing_ok=True)
    )
    curated_df = warehouse.read("play_by_play", missing_ok=True)
    pending_df = backlog.pending_games(warehouse.read("games"), staged_df, curated_df)
    return pending_df.agg(count("*").alias("pending_games"))


def next_batch(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the next batch of games the backfill would fetch."""
    return backlog.get_first_batch(
        backlog.find_unstaged_games(Warehouse(spark, data_dir)), batch_size
    )


def batch_plan(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split the entire backlog into numbered fetch batches."""
    return backlog.build_batch_id_lists(
        backlog.find_unstaged_games(Warehouse(spark, data_dir)), batch_size
    )


def fetch_by_key(
    spark: SparkSession, data_dir: str, max_attempts: int = 3
) -> DataFrame:
    """Fetch each finished game's document with retries and summarize its final response."""
    warehouse = Warehouse(spark, data_dir)
    finished_games_df = warehouse.read("games").filter(is_finished())
    transport = _create_recorded_transport(warehouse)
    responses_df = fetch_with_retries(
        finished_games_df, "game_id", DOCUMENT_URL, transport, max_attempts
    )
    return classify_responses(responses_df).select(
        "game_id",
        "url",
        col("attempt").alias("requests"),
        "http_status",
        octet_length("body").cast("bigint").alias("body_bytes"),
        "returned_id",
    )


def append_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append buffered documents for games not yet staged, then clear the batch buffer."""
    return documents.drain_batch_buffer(Warehouse(spark, data_dir).working_copy())


def backfill(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Request each unstaged finished game once and stage the valid responses."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    responses_df = Backfill(
        warehouse, _create_recorded_transport(warehouse), batch_size=batch_size
    ).run()
    return responses_df.select("game_id", "outcome", "play_count")


def backfill_until_drained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the backfill while it makes progress and report the request count per game."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    responses_df = Backfill(
        warehouse, _create_recorded_transport(warehouse)
    ).run_until_drained()
    is_staged = (col("outcome") == "staged").alias("staged")
    return responses_df.select(
        "game_id", is_staged, col("attempt").alias("requests"), "play_count"
    )


def shred_plays(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the play table from all staged documents."""
    return plays.rebuild_plays(Warehouse(spark, data_dir).working_copy(), as_of, strict)


def shred_roster(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the roster table from all staged documents, with names in the default locale."""
    return plays.rebuild_roster(
        Warehouse(spark, data_dir).working_copy(), as_of, strict
    )


def incremental_shred_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the play table from new and refetched documents only, and summarize it by game."""
    return plays.update_plays(Warehouse(spark, data_dir).working_copy())


def dedupe_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the play table, keeping the latest revision of each play."""
    return plays.compact_plays(Warehouse(spark, data_dir).working_copy())


def dedupe_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the roster table, keeping the latest row per player and game."""
    return plays.compact_roster(Warehouse(spark, data_dir).working_copy())


def auto_shred_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred each array in the documents into its own table and list the derived columns."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    auto_shred.auto_shred(warehouse)
    return auto_shred.describe_columns(warehouse)


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one current record per player from the per-game rosters."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    players_df = players.directory(
        warehouse.read("game_roster"), warehouse.read("games")
    )
    return warehouse.table("players").replace(players_df)


def player_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-game stats for each player, including rostered players with no recorded plays."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    game_logs_df = game_logs.game_logs(
        warehouse.read("play_by_play"), warehouse.read("game_roster")
    )
    return warehouse.table("player_game_logs").replace(game_logs_df)


def export_game_documents(
    spark: SparkSession, data_dir: str, plays_per_piece: int = export.PLAYS_PER_CHUNK
) -> DataFrame:
    """Archive the curated plays and rosters as JSON documents that can be shredded again."""
    return export.archive_documents(
        Warehouse(spark, data_dir).working_copy(), plays_per_piece
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recurring load and report each table's row count before and after."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return refresh(warehouse, _create_recorded_transport(warehouse))


def refresh_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recurring load but shred only new documents, keeping all other stored games."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return refresh(warehouse, _create_recorded_transport(warehouse), incremental=True)


def first_load_to_win_rate(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Build a new warehouse from the feeds alone and compute first-to-N win rates from it."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, into) if into else Warehouse.empty(spark)
    refresh(target, _create_recorded_transport(source), feeds=source)
    return first_to_n.win_rates(
        *read_tables(spark, target.root, "play_by_play", "games")
    )


def _create_recorded_transport(warehouse: Warehouse) -> RecordedTransport:
    return RecordedTransport(warehouse.table("source_replies").read())
