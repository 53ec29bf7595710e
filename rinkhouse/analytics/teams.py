"""Team records from final scores: standings, streaks, head-to-head results and ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    rank,
    struct,
    when,
)

from rinkhouse.functions.conditions import all_not_null, flag
from rinkhouse.functions.ordering import descending_timestamp_key, nulls_last_key
from rinkhouse.functions.times import REGULATION_PERIODS
from rinkhouse.operators.paired_comparisons import fit_bradley_terry
from rinkhouse.operators.sequences import with_run_number
from rinkhouse.schemas import COMPETITIVE_GAME_TYPES, REGULAR_SEASON, is_finished

POINTS_PER_WIN = 2


def get_latest_team_names(teams: DataFrame) -> DataFrame:
    """Return the most recently updated name for each team id."""
    sort_key = struct(
        descending_timestamp_key("update_dtm"), nulls_last_key("team_name")
    )
    return teams.groupBy("team_id").agg(
        min_by("team_name", sort_key).alias("team_name")
    )


def unpivot_games_by_team(games: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each game between two distinct teams into one row per team, keeping ``columns``."""

    def build_side_struct(side: str, opponent_side: str) -> Column:
        return struct(
            lit(side).alias("side"),
            col(f"{side}_team_id").alias("team_id"),
            col(f"{opponent_side}_team_id").alias("opponent_id"),
            col(f"{side}_score").alias("goals_for"),
            col(f"{opponent_side}_score").alias("goals_against"),
        )

    sides = inline(
        array(
            build_side_struct("home", "visiting"), build_side_struct("visiting", "home")
        )
    )
    return games.filter(col("home_team_id") != col("visiting_team_id")).select(
        *columns, sides
    )


def team_games(games: DataFrame, game_types: Sequence[int]) -> DataFrame:
    """Return one row per team for each finished game with a final score and two distinct teams."""
    finished_games = games.filter(
        is_finished(game_types) & all_not_null("home_score", "visiting_score")
    )
    team_rows = unpivot_games_by_team(
        finished_games, "season_id", "game_id", "game_date", "period"
    ).drop("side")
    goals_for = col("goals_for")
    goals_against = col("goals_against")
    return team_rows.withColumns(
        {"won": goals_for > goals_against, "tied": goals_for == goals_against}
    )


def compute_standings(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute regular-season standings. An overtime loss earns a point in seasons with that rule."""
    lost_in_overtime = ~col("won") & ~col("tied") & (col("period") > REGULATION_PERIODS)
    records = (
        team_games(games, [REGULAR_SEASON])
        .groupBy("season_id", "team_id")
        .agg(
            count("*").alias("games_played"),
            count_if("won").alias("wins"),
            count_if(lost_in_overtime).alias("late_defeats"),
            count_if("tied").alias("tied_games"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
        )
    )
    wins, ties = col("wins"), col("tied_games")
    overtime_losses = col("late_defeats") * flag(col("point_for_ot_loss_in_us") == 1)
    standings = records.join(seasons, "season_id").select(
        "season_id",
        "team_id",
        "games_played",
        wins,
        (col("games_played") - wins - ties - overtime_losses).alias("losses"),
        overtime_losses.alias("overtime_losses"),
        ties,
        (POINTS_PER_WIN * wins + ties + overtime_losses).alias("points"),
        "goals_for",
        "goals_against",
    )
    standings_window = Window.partitionBy("season_id").orderBy(
        desc("points"), desc("wins"), desc(col("goals_for") - col("goals_against"))
    )
    return standings.withColumn("standing", rank().over(standings_window))


def win_streaks(games: DataFrame) -> DataFrame:
    """Return the win streak count and longest streak per team and season; ties go to the earliest."""
    partition_cols = ["season_id", "team_id"]
    order_cols = ["game_date", "game_id"]
    results = team_games(
        games.filter(all_not_null("season_id", "game_date")), COMPETITIVE_GAME_TYPES
    )
    streaks = (
        with_run_number(
            results.select(*partition_cols, *order_cols, "won"),
            partition_cols,
            order_cols,
            "won",
        )
        .groupBy(*partition_cols, "run_number", "won")
        .agg(
            count("*").alias("length"),
            min_by("game_id", struct(*order_cols)).alias("first_game_id"),
            max_by("game_id", struct(*order_cols)).alias("last_game_id"),
        )
    )
    streak_sort_key = struct(
        "length", -col("run_number"), "first_game_id", "last_game_id"
    )
    longest_streak = F.max(when(col("won"), streak_sort_key))
    return streaks.groupBy(partition_cols).agg(
        count_if("won").alias("streak_count"),
        coalesce(longest_streak["length"], lit(0)).alias("longest_streak"),
        longest_streak["first_game_id"].alias("first_game_id"),
        longest_streak["last_game_id"].alias("last_game_id"),
    )


def compute_head_to_head(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the all-time record for each franchise pair that met; ``franchise_a`` is the lower id."""
    latest_franchise = F.max(struct("update_dtm", "franchise_id"))["franchise_id"]
    franchises = teams.groupBy("team_id").agg(latest_franchise)
    records = (
        team_games(games, COMPETITIVE_GAME_TYPES)
        .groupBy("team_id", "opponent_id")
        .agg(
            count("*").alias("game_count"),
            count_if("won").alias("a_wins"),
            count_if(~col("won") & ~col("tied")).alias("b_wins"),
            count_if("tied").alias("tied_games"),
            F.sum("goals_for").alias("a_goals"),
            F.sum("goals_against").alias("b_goals"),
            F.max("game_date").alias("last_game_date"),
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in records.columns[2:-1])
    return (
        records.join(franchises.toDF("team_id", "franchise_a"), "team_id")
        .join(franchises.toDF("opponent_id", "franchise_b"), "opponent_id")
        .filter(col("franchise_a") < col("franchise_b"))
        .groupBy("franchise_a", "franchise_b")
        .agg(*sum_exprs, F.max("last_game_date").alias("last_game_date"))
    )


def compute_strength_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's Bradley-Terry strength per season, counting a tie as half a win."""
    win_credit = count_if("won") + count_if("tied") / 2
    matchups = (
        team_games(games.filter(isnotnull("season_id")), COMPETITIVE_GAME_TYPES)
        .groupBy("season_id", "team_id", "opponent_id")
        .agg(count("*"), win_credit)
        .toDF("league", "side", "opponent", "games", "wins")
    )
    ratings = fit_bradley_terry(matchups)
    return ratings.toDF(
        "season_id", "team_id", "games_played", "win_credit", "strength"
    )
