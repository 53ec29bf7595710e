"""Team time on ice and goals by skater strength, such as 5-on-4."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rinkhouse.analytics.play_stats import is_play_type
from rinkhouse.functions.conditions import all_not_null, flag
from rinkhouse.functions.times import parse_clock_seconds
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.sequences import with_previous
from rinkhouse.schemas import OWNER_TEAM_COLUMN, PLAY_KEY_COLUMNS, PLAY_ORDER_COLUMNS

SECONDS_PER_HOUR = 3600

# Place value of the situation code digit that holds each side's skater count.
_SKATER_DIGIT_DIVISORS = {"home": 10, "visiting": 100}
_GAME_COLUMNS = ["game_id", "season_id", "home_team_id", "visiting_team_id"]
_EVENT_COLUMNS = ["period", "clock", "code"]


def time_and_goals_by_strength(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate seconds played, goals and goals per hour by season, team and skater counts.

    A play's situation lasts until the game's next play, if that is later in the same period. Plays
    missing a sort order, a period, a well-formed clock or a situation code are excluded.
    """
    transitions = with_previous(
        _get_distinct_events(plays, games),
        ["game_id"],
        PLAY_ORDER_COLUMNS,
        _EVENT_COLUMNS,
    )
    elapsed = col("clock") - col("previous_clock")
    duration = when((col("period") == col("previous_period")) & (elapsed > 0), elapsed)
    # Attribute each play's goals to its own situation and the elapsed time to the previous one.
    goals_entry = _entry(col("code"), lit(0), col("home_goals"), col("visiting_goals"))
    duration_entry = _entry(
        coalesce("previous_code", "code"), zeroifnull(duration), lit(0), lit(0)
    )
    perspectives = array(
        _build_team_perspective("home", "visiting"),
        _build_team_perspective("visiting", "home"),
    )
    goal_cols = ("goals_for", "goals_against")
    hourly_rates = {
        f"{name}_per_hour": try_divide(col(name) * SECONDS_PER_HOUR, "seconds_played")
        for name in goal_cols
    }
    return (
        transitions.select(*_GAME_COLUMNS, inline(array(goals_entry, duration_entry)))
        .select("season_id", inline(perspectives))
        .groupBy("season_id", "team_id", "own_skaters", "opponent_skaters")
        .agg(*(F.sum(name).alias(name) for name in ("seconds_played", *goal_cols)))
        .withColumns(hourly_rates)
    )


def _get_distinct_events(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return distinct valid plays of games between two different teams, with per-side goal flags."""
    valid_plays = plays.select(
        *PLAY_KEY_COLUMNS,
        col("play_period_num").alias("period"),
        parse_clock_seconds(col("play_time_in_period")).alias("clock"),
        col("play_situation_code").alias("code"),
        when(is_play_type("goal"), col(OWNER_TEAM_COLUMN)).alias("scoring_team"),
    ).filter(
        all_not_null("play_sort_order", *_EVENT_COLUMNS) & col("code").between(0, 9999)
    )
    matchups = games.filter(col("home_team_id") != col("visiting_team_id")).select(
        _GAME_COLUMNS
    )
    goal_flags = (
        F.max(flag(col("scoring_team") == col(f"{side}_team_id"))).alias(
            f"{side}_goals"
        )
        for side in _SKATER_DIGIT_DIVISORS
    )
    joined = join_lookup(valid_plays, matchups, "game_id")
    return joined.groupBy(*_GAME_COLUMNS, *PLAY_ORDER_COLUMNS, *_EVENT_COLUMNS).agg(
        *goal_flags
    )


def _entry(
    situation_code: Column, seconds: Column, home_goals: Column, visiting_goals: Column
) -> Column:
    return struct(
        situation_code.alias("code"),
        seconds.alias("seconds"),
        home_goals.alias("home_goals"),
        visiting_goals.alias("visiting_goals"),
    )


def _build_team_perspective(team_side: str, opponent_side: str) -> Column:
    def extract_skater_count(side: str) -> Column:
        return expr(f"code div {_SKATER_DIGIT_DIVISORS[side]} % 10").cast("int")

    return struct(
        col(f"{team_side}_team_id").alias("team_id"),
        extract_skater_count(team_side).alias("own_skaters"),
        extract_skater_count(opponent_side).alias("opponent_skaters"),
        col("seconds").alias("seconds_played"),
        col(f"{team_side}_goals").alias("goals_for"),
        col(f"{opponent_side}_goals").alias("goals_against"),
    )
