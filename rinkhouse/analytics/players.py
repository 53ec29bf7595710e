"""Player career summaries and season leaderboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    min_by,
    posexplode,
    rank,
    struct,
)

from rinkhouse.analytics.play_stats import SHOTS_ON_GOAL, is_play_type, is_not_shootout
from rinkhouse.functions.conditions import all_not_null
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.sequences import with_run_number
from rinkhouse.schemas import (
    ASSIST_COLUMNS,
    LEAGUE_GAME_TYPES,
    PLAY_KEY_COLUMNS,
    PLAY_TYPE_COLUMN,
    REGULAR_SEASON,
    SCORER_COLUMN,
)


def directory(roster: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row per player with their latest roster attributes and a career summary."""
    attribute_cols = [
        "team_id",
        "player_last_name",
        "player_first_name",
        "player_position_code",
    ]
    roster_rows = roster.select("player_id", "game_id", "create_dtm", *attribute_cols)
    roster_rows = roster_rows.filter(isnotnull("player_id"))
    game_counts = roster_rows.groupBy("player_id").agg(
        count_distinct("game_id").alias("games_dressed")
    )
    # Each player has few attribute combinations, so pre-aggregating keeps the distinct counts cheap.
    careers = (
        join_lookup(
            roster_rows, games.select("game_id", "game_date"), "game_id", "left"
        )
        .groupBy("player_id", *attribute_cols)
        .agg(
            F.min("game_date").alias("first_game_date"),
            F.max(struct("game_date", "game_id", "create_dtm")).alias("seen"),
        )
        .groupBy("player_id")
        .agg(
            F.max(struct("seen", *attribute_cols)).alias("latest"),
            count_distinct("team_id").alias("team_count"),
            count_distinct("player_last_name").alias("last_name_spellings"),
            F.min("first_game_date").alias("first_game_date"),
        )
    )
    return careers.join(game_counts, "player_id").select(
        "player_id",
        "latest.player_first_name",
        "latest.player_last_name",
        "latest.player_position_code",
        "latest.team_id",
        "games_dressed",
        "team_count",
        "last_name_spellings",
        "first_game_date",
        col("latest.seen.game_date").alias("last_game_date"),
    )


def team_stints(roster: DataFrame, games: DataFrame) -> DataFrame:
    """Group each player's consecutive league games with one team into stints, numbered by date."""
    league_games = games.filter(col("game_type").isin(*LEAGUE_GAME_TYPES))
    game_dates = league_games.filter(isnotnull("game_date")).select(
        "game_id", "game_date"
    )
    appearance_cols = ["player_id", "game_id", "team_id"]
    roster_rows = roster.filter(all_not_null(*appearance_cols)).select(appearance_cols)
    appearances = join_lookup(roster_rows, game_dates, "game_id").distinct()
    return (
        with_run_number(appearances, ["player_id"], ["game_date", "game_id"], "team_id")
        .groupBy(
            "player_id", col("run_number").cast("int").alias("stint_no"), "team_id"
        )
        .agg(
            F.min("game_date").alias("first_game_date"),
            F.max("game_date").alias("last_game_date"),
            count("*").alias("appearances"),
        )
    )


def scoring_leaders(
    plays: DataFrame, games: DataFrame, roster: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top point scorers per regular season. Ties may yield more than ``places`` rows."""
    points_window = Window.partitionBy("season_id").orderBy(
        desc("points"), desc("goals")
    )
    regular_games = _get_regular_season_games(games)
    leaders = (
        join_lookup(_get_goal_credits(plays), regular_games, "game_id")
        .groupBy("season_id", "player_id")
        .agg(
            count_if("is_scorer").alias("goals"),
            count_if(~col("is_scorer")).alias("assists"),
            count("*").alias("points"),
        )
        .withColumn("standing", rank().over(points_window))
        .filter(col("standing") <= places)
    )
    return leaders.join(
        _get_most_common_last_names(roster), "player_id", "left"
    ).select(
        "season_id",
        "player_id",
        "player_last_name",
        "goals",
        "assists",
        "points",
        "standing",
    )


def rank_save_leaders(
    plays: DataFrame, games: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Rank goalies who played the season's minimum number of regular-season games by save rate.

    Games with goals but no recorded saves are excluded, because shots were not tracked in them.
    """
    goalie_col = "play_detail_goalie_in_net_id"
    tracked_games = (
        plays.filter(is_play_type("shot-on-goal")).select("game_id").distinct()
    )
    season_minimums = seasons.select(
        "season_id",
        col("minimum_regular_games_for_goalie_stats_leaders").alias("minimum"),
    )
    shots_faced = F.sum("shots")
    goals_against = F.sum("goals")
    save_rate_window = Window.partitionBy("season_id").orderBy(desc("save_rate"))
    return (
        plays.filter(
            is_play_type(*SHOTS_ON_GOAL) & isnotnull(goalie_col) & is_not_shootout()
        )
        .select(*PLAY_KEY_COLUMNS, PLAY_TYPE_COLUMN, col(goalie_col).alias("goalie_id"))
        .distinct()
        .groupBy("game_id", "goalie_id")
        .agg(count("*").alias("shots"), count_if(is_play_type("goal")).alias("goals"))
        .join(
            _get_regular_season_games(games).join(tracked_games, "game_id"), "game_id"
        )
        .groupBy("season_id", "goalie_id")
        .agg(
            count("*").alias("games_played"),
            shots_faced.alias("shots_faced"),
            goals_against.alias("goals_against"),
            ((shots_faced - goals_against) / shots_faced).alias("save_rate"),
        )
        .join(season_minimums, "season_id")
        .filter(isnull("minimum") | (col("games_played") >= col("minimum")))
        .drop("minimum")
        .withColumn("standing", rank().over(save_rate_window))
    )


def _get_regular_season_games(games: DataFrame) -> DataFrame:
    regular_games = games.filter(
        (col("game_type") == REGULAR_SEASON) & isnotnull("season_id")
    )
    return regular_games.select("game_id", "season_id")


def _get_goal_credits(plays: DataFrame) -> DataFrame:
    """Return one row per goal, player and ``is_scorer``, using each goal's latest revision."""
    credited_players = posexplode(array(SCORER_COLUMN, *ASSIST_COLUMNS)).alias(
        "role", "player_id"
    )
    # Filter null player ids after the window: the latest revision may credit no players.
    return (
        plays.filter(is_play_type("goal") & is_not_shootout())
        .select(*PLAY_KEY_COLUMNS, "create_dtm", credited_players)
        .groupBy(*PLAY_KEY_COLUMNS, "player_id", (col("role") == 0).alias("is_scorer"))
        .agg(F.max("create_dtm").alias("named_dtm"))
        .withColumn(
            "revised_dtm",
            F.max("named_dtm").over(Window.partitionBy(*PLAY_KEY_COLUMNS)),
        )
        .filter(isnotnull("player_id") & (col("named_dtm") == col("revised_dtm")))
    )


def _get_most_common_last_names(roster: DataFrame) -> DataFrame:
    name_col = "player_last_name"
    name_counts = (
        roster.filter(isnotnull(name_col)).groupBy("player_id", name_col).count()
    )
    most_common_name = min_by(name_col, struct(-col("count"), name_col))
    return name_counts.groupBy("player_id").agg(most_common_name.alias(name_col))
