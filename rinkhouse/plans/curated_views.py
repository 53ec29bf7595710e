"""Simple views over the curated tables, plus the intermediate steps of the first-to-N analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_first,
    lit,
    when,
)

from rinkhouse.analytics import first_to_n
from rinkhouse.analytics.play_stats import SHOTS_ON_GOAL, is_play_type
from rinkhouse.functions.conditions import any_not_null, flag
from rinkhouse.functions.rates import percent
from rinkhouse.loads.backlog import build_batch_id_lists, find_unstaged_games
from rinkhouse.loads.documents import get_staged_game_ids
from rinkhouse.loads.refresh import LOADED_TABLES
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.rows import union_all
from rinkhouse.schemas import (
    COMPETITIVE_GAME_TYPES,
    FINISHED_STATE_ID,
    OWNER_TEAM_COLUMN,
    PLAY_KEY_COLUMNS,
    PLAY_TYPE_COLUMN,
    SCORER_COLUMN,
    SCORES,
    is_finished,
)
from rinkhouse.warehouse import Warehouse, read_tables


def finished_games(
    spark: SparkSession,
    data_dir: str,
    game_types: Sequence[int] = COMPETITIVE_GAME_TYPES,
    state: int = FINISHED_STATE_ID,
) -> DataFrame:
    """Return finished games, limited by default to the regular season and playoffs."""
    return _read_games(spark, data_dir).filter(is_finished(game_types, state))


def eligible_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that should have a document: finished games, including preseason."""
    return (
        _read_games(spark, data_dir)
        .filter(is_finished())
        .select("game_id", "season_id", "game_type")
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches needed to refetch every eligible game."""
    return build_batch_id_lists(eligible_games(spark, data_dir).select("game_id"))


def backlog_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unstaged games per season, with the total backlog size on each row."""
    warehouse = Warehouse(spark, data_dir)
    pending_df = find_unstaged_games(warehouse).join(warehouse.read("games"), "game_id")
    counts_df = pending_df.groupBy("season_id").agg(count("*").alias("pending_games"))
    return counts_df.withColumn(
        "all_pending_games", counts_df.agg(F.sum("pending_games")).scalar()
    )


def loaded_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game ID of every staged document and curated play, labeled by layer."""
    documents_df, plays_df = read_tables(
        spark, data_dir, "staged_documents", "play_by_play"
    )
    staged_df = get_staged_game_ids(documents_df).withColumn("layer", lit("staged"))
    return staged_df.unionByName(
        plays_df.select("game_id", lit("curated").alias("layer"))
    )


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each loaded table."""
    tables = zip(LOADED_TABLES, read_tables(spark, data_dir, *LOADED_TABLES))
    row_count = count("*").alias("row_count")
    return union_all(
        df.agg(lit(name).alias("table_name"), row_count) for name, df in tables
    )


def game_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's start time and teams, using the documents' home/away naming."""
    return _read_games(spark, data_dir).select(
        "game_id",
        col("eastern_start_dtm").alias("start_dtm"),
        "home_team_id",
        col("visiting_team_id").alias("away_team_id"),
    )


def games_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort games by season, then by date descending, with null dates first in each season."""
    sort_keys = asc_nulls_last("season_id"), desc_nulls_first("game_date"), "game_id"
    return (
        _read_games(spark, data_dir)
        .select("season_id", "game_date", "game_id")
        .orderBy(*sort_keys)
    )


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each game's result as home, visiting, tie, unfinished or unknown."""
    home_score = col("home_score")
    visiting_score = col("visiting_score")
    result = (
        when(col("game_state_id") != FINISHED_STATE_ID, "unfinished")
        .when(home_score > visiting_score, "home")
        .when(home_score < visiting_score, "visiting")
        .when(home_score == visiting_score, "tie")
        .otherwise("unknown")
    )
    return _read_games(spark, data_dir).select("game_id", result.alias("result"))


def game_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the higher-scoring team in each game, excluding ties and null scores."""
    home_score = col("home_score")
    visiting_score = col("visiting_score")
    winner = when(home_score > visiting_score, col("home_team_id")).otherwise(
        col("visiting_team_id")
    )
    decided_df = _read_games(spark, data_dir).filter(home_score != visiting_score)
    return decided_df.select("game_id", winner.alias("team_id"))


def game_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's goal difference and a flag for one-goal games."""
    return _read_games(spark, data_dir).select(
        "game_id",
        (col("home_score") - col("visiting_score")).alias("home_lead"),
        F.abs("home_lead").alias("margin"),
        (col("margin") == 1).alias("is_one_goal_game"),
    )


def game_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shutouts and wins after regulation; a flag is null if it cannot be determined."""
    games_df = first_to_n.outcomes(
        _read_games(spark, data_dir), "home_score", "visiting_score", "period"
    )
    home_won = col("home_win") != 0
    visitors_won = col("visiting_win") != 0
    is_shutout = home_won & (col("visiting_score") == 0) | visitors_won & (
        col("home_score") == 0
    )
    is_overtime_win = (home_won | visitors_won) & (col("period") >= 4)
    return games_df.select(
        "game_id",
        is_shutout.alias("is_shutout"),
        is_overtime_win.alias("is_overtime_win"),
    )


def home_wins_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count home wins and all other finished games per season."""
    games_df = first_to_n.outcomes(
        _read_games(spark, data_dir).filter(is_finished()), "season_id"
    )
    other_game_count = F.sum(flag(col("home_win") == 0)).alias("other_games")
    return games_df.groupBy("season_id").agg(
        F.sum("home_win").alias("home_wins"), other_game_count
    )


def all_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play-by-play table unchanged."""
    return Warehouse(spark, data_dir).read("play_by_play")


def dated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to their game's season and date, dropping plays with no matching game."""
    game_dates_df = _read_games(spark, data_dir).select(
        "game_id", "season_id", "game_date"
    )
    return join_lookup(
        all_plays(spark, data_dir).select(*PLAY_KEY_COLUMNS, PLAY_TYPE_COLUMN),
        game_dates_df,
        "game_id",
    )


def create_goal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table containing only goals, a small fraction of all plays."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    goals_df = warehouse.read("play_by_play").filter(is_play_type("goal"))
    return warehouse.table("goals").replace(
        goals_df.select(*PLAY_KEY_COLUMNS, OWNER_TEAM_COLUMN, SCORER_COLUMN, *SCORES)
    )


def shooting_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's goals as a percentage of its recorded shots on goal."""
    return (
        all_plays(spark, data_dir)
        .filter(is_play_type(*SHOTS_ON_GOAL))
        .groupBy(col(OWNER_TEAM_COLUMN).alias("team_id"))
        .agg(count_if(is_play_type("goal")).alias("goals"), count("*").alias("shots"))
        .withColumn("shooting_pct", percent(col("goals"), col("shots")))
    )


def running_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays with a non-null home or away score."""
    return (
        all_plays(spark, data_dir)
        .filter(any_not_null(*SCORES))
        .select(*PLAY_KEY_COLUMNS, *SCORES)
    )


def previous_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each running score with the previous score in its game, starting from 0-0."""
    return first_to_n.get_counter_transitions(all_plays(spark, data_dir))


def score_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each running score with flags for whether each team's score increased."""
    return first_to_n.with_scored_flags(previous_scores(spark, data_dir))


def first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goals used for first-to-N win rates: those after which the scoring team leads."""
    goals_df = first_to_n.arrivals(
        all_plays(spark, data_dir), _read_games(spark, data_dir)
    )
    return goals_df.select(*PLAY_KEY_COLUMNS, "scored_point", "scored_and_won")


def _read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("games")
