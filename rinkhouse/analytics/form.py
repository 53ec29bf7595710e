"""Point-in-time features for each team's recent form and rest days before a game."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    least,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from rinkhouse.analytics.teams import unpivot_games_by_team
from rinkhouse.functions.conditions import all_not_null, flag
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.sequences import with_preceding_aggregates
from rinkhouse.schemas import COMPETITIVE_GAME_TYPES, FINISHED_STATE_ID
from rinkhouse.sources.folders import materialize

RECENT_GAMES = 10

_TOTAL_TO_AVERAGE_COLUMNS = {
    "wins": "recent_win_rate",
    "goals_for": "recent_goals_for",
    "goals_against": "recent_goals_against",
}


def pregame_form(games: DataFrame, recent_games: int = RECENT_GAMES) -> DataFrame:
    """Compute both teams' recent form for each competitive game that has a date.

    Only games on earlier dates are used, so the features can feed a forecast without leakage.
    Rolling sums are the difference of two running totals, so no task holds a team's full history.
    """
    if recent_games < 1:
        raise ValueError("Form needs at least one recent game.")
    dated_games = games.filter(
        col("game_type").isin(*COMPETITIVE_GAME_TYPES) & all_not_null("game_date")
    )
    team_games = unpivot_games_by_team(
        dated_games, "game_id", "game_date", "game_state_id"
    )
    is_played = (col("game_state_id") == FINISHED_STATE_ID) & all_not_null(
        "goals_for", "goals_against"
    )
    totals = materialize(
        _compute_running_totals(team_games.filter(is_played)), "team-totals"
    )

    daily_counts = team_games.groupBy("team_id", "game_date").agg(
        count_if(is_played).alias("games")
    )
    prior_games = col("preceding_games")
    window_end_totals, window_start_totals = (
        totals.select(
            "team_id", col("number").alias(f"{name}_number"), struct("*").alias(name)
        )
        for name in ("now", "then")
    )
    rolling_averages = (
        try_divide(
            (col(f"now.{total_col}") - zeroifnull(f"then.{total_col}")).cast("double"),
            least(prior_games, lit(recent_games)),
        ).alias(average_col)
        for total_col, average_col in _TOTAL_TO_AVERAGE_COLUMNS.items()
    )
    form = (
        with_preceding_aggregates(
            daily_counts, ["team_id"], ["game_date"], sums=["games"]
        )
        .withColumns(
            {"now_number": prior_games, "then_number": prior_games - recent_games}
        )
        .join(window_end_totals, ["team_id", "now_number"], "left")
        .join(window_start_totals, ["team_id", "then_number"], "left")
        .select(
            "team_id",
            "game_date",
            prior_games.alias("prior_games"),
            datediff("game_date", "now.game_date")
            .cast("bigint")
            .alias("days_since_last"),
            *rolling_averages,
        )
    )
    with_form = join_lookup(
        team_games, materialize(form, "team-form"), ["team_id", "game_date"]
    )
    return with_form.select("game_id", "team_id", "side", *form.columns[1:])


def _compute_running_totals(played_games: DataFrame) -> DataFrame:
    """Compute each team's inclusive running totals, with ``number`` as the game's 1-based index."""
    results = played_games.select(
        "team_id",
        "game_date",
        "game_id",
        lit(1).alias("number"),
        flag(col("goals_for") > col("goals_against")).alias("wins"),
        *(col(name).cast("decimal(20,0)") for name in ("goals_for", "goals_against")),
    )
    sum_cols = ["number", *_TOTAL_TO_AVERAGE_COLUMNS]
    with_preceding = with_preceding_aggregates(
        results, ["team_id"], ["game_date", "game_id"], sums=sum_cols
    )
    running_totals = (
        (col(f"preceding_{name}") + col(name)).alias(name) for name in sum_cols
    )
    return with_preceding.select("team_id", "game_date", *running_totals)
