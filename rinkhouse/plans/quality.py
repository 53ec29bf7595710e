"""Profiling of the raw JSON and data quality checks on the curated tables."""

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.analytics.sketches import profile_columns
from rinkhouse.loads.documents import get_staged_game_ids
from rinkhouse.loads.history import find_missed_corrections
from rinkhouse.loads.snapshots import FEEDS, GAMES, get_latest_pages
from rinkhouse.quality import documents, feeds, freshness, integrity, paging, scores
from rinkhouse.schemas import PLAYS_KEY
from rinkhouse.warehouse import Warehouse, read_tables


def profile_root_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the documents' top-level keys, with their min and max index in sorted key order."""
    return documents.profile_keys_at_path(_read_staged_documents(spark, data_dir))


def profile_play_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys of each document's first play, with their min and max index."""
    return documents.profile_keys_at_path(
        _read_staged_documents(spark, data_dir), [PLAYS_KEY, 0]
    )


def profile_detail_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the detail keys of each document's first play, with their min and max index."""
    return documents.profile_keys_at_path(
        _read_staged_documents(spark, data_dir), [PLAYS_KEY, 0, "details"]
    )


def profile_all_detail_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the detail keys of all plays, grouped by play type."""
    return documents.profile_detail_keys_by_play_type(
        _read_staged_documents(spark, data_dir)
    )


def json_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of every JSON path in the staged documents, by JSON type."""
    return documents.profile_json_paths(_read_staged_documents(spark, data_dir))


def unmapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by finding source keys that are not mapped to a curated column."""
    return documents.find_unmapped_keys(_read_staged_documents(spark, data_dir))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and first occurrence of strict cast failures per numeric play field."""
    return documents.count_cast_failures(_read_staged_documents(spark, data_dir))


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every staged document and copy the invalid ones to quarantine."""
    return documents.validate_staging(Warehouse(spark, data_dir).working_copy())


def not_in_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show why staging avoids NOT IN: a single null staged id would filter out every row."""
    batches = Warehouse(spark, data_dir).read("fetched_batches")
    return documents.check_not_in_staging(
        batches, _read_staged_documents(spark, data_dir)
    )


def flatten_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the games feed for inspection, with each element's index, type and JSON text."""
    return feeds.explode_raw_elements(
        Warehouse(spark, data_dir).read("game_feed"), GAMES
    )


def snapshot_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting ids in each retrieval of the three list feeds."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.summarize_key_issues(
        {feed: warehouse.read(feed.responses) for feed in FEEDS}
    )


def missed_game_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections in the latest snapshot that the merge skips as game state is unchanged."""
    responses, games = read_tables(spark, data_dir, "game_feed", "games")
    return find_missed_corrections(get_latest_pages(responses), games)


def stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished games whose staged documents were all fetched before the game ended."""
    table_names = ("games", "game_endings", "staged_documents", "gameday_documents")
    games, endings, staged_docs, gameday_docs = read_tables(
        spark, data_dir, *table_names
    )
    return freshness.find_stale_games(games, endings, staged_docs.union(gameday_docs))


def lost_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pagination gaps in each games feed retrieval and count the known games in each gap."""
    return paging.find_missing_pages(Warehouse(spark, data_dir).working_copy())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key between the curated tables."""
    return integrity.count_orphans(Warehouse(spark, data_dir).read)


def layer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backfill progress by season and game type."""
    games, plays, roster = read_tables(
        spark, data_dir, "games", "play_by_play", "game_roster"
    )
    return integrity.compute_layer_coverage(
        games,
        get_staged_game_ids(_read_staged_documents(spark, data_dir)),
        plays,
        roster,
    )


def reconcile_final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each game's last play-by-play score matches its final score."""
    return scores.reconcile_scores(
        *read_tables(spark, data_dir, "play_by_play", "games")
    )


def score_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose running scores decrease, jump or repeat, which distorts first-to-N rates."""
    return scores.sequence_anomalies(Warehouse(spark, data_dir).read("play_by_play"))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the plays recorded under each game id; a valid game has one session."""
    return scores.sessions(Warehouse(spark, data_dir).read("play_by_play"))


def season_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season's expected game count with the count in the games table."""
    return integrity.check_season_completeness(
        *read_tables(spark, data_dir, "games", "seasons")
    )


def approx_play_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and approximate distinct count of each play column."""
    return profile_columns(Warehouse(spark, data_dir).read("play_by_play"))


def _read_staged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("staged_documents")
