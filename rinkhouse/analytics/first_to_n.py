"""Win rates for the first side to reach N goals.

Plays carry running counters. A side *scores* on a play if its counter is higher than on the game's
previous play with counters. It is *first to N* (an *arrival*) if it is then strictly ahead, so a
tying goal never counts. A tie or a null final score is not a win. All game types and states are
included; filter the inputs to restrict them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    grouping,
    isnotnull,
    lit,
    sqrt,
    when,
)

from rinkhouse.analytics.teams import get_latest_team_names
from rinkhouse.functions.conditions import any_not_null, flag
from rinkhouse.functions.rates import percent
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.rows import repeated
from rinkhouse.operators.sequences import with_previous
from rinkhouse.schemas import (
    AWAY_SCORE,
    HOME_SCORE,
    PLAY_KEY_COLUMNS,
    PLAY_ORDER_COLUMNS,
    SCORES,
)

CounterColumns = tuple[str, str]
"""The column names of a running counter, as (home, visiting)."""

OUTCOME_COLUMNS = ("home_win", "visiting_win")


def outcomes(games: DataFrame, *keep: str) -> DataFrame:
    """Return each game's ``home_win`` and ``visiting_win`` flags, plus the ``keep`` columns."""
    home = col("home_score")
    visiting = col("visiting_score")
    win_flags = flag(home > visiting).alias("home_win"), flag(visiting > home).alias(
        "visiting_win"
    )
    return games.select("game_id", *win_flags, *keep)


def plays_with_outcome(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Inner-join plays that have a running score to their game's final outcome."""
    return join_lookup(plays.filter(any_not_null(*SCORES)), outcomes(games), "game_id")


def get_counter_transitions(
    plays: DataFrame, counter: CounterColumns = SCORES
) -> DataFrame:
    """Return every play that has the counter, with lagged ``previous_`` values defaulting to 0.

    Exact duplicates skip the sort: each follows its original, so its lagged values equal its own.
    """
    row_counts = (
        _select_counter_rows(plays, counter)
        .groupBy(*PLAY_KEY_COLUMNS, *counter)
        .count()
    )
    # Both branches filter on the count so that they share one scan and one shuffle.
    distinct_rows = row_counts.filter(col("count") > 0)
    duplicates = repeated(row_counts, col("count") - 1)
    lagged_duplicates = duplicates.withColumns(
        {f"previous_{name}": col(name) for name in counter}
    )
    return (
        _with_previous_counters(distinct_rows, counter)
        .unionByName(lagged_duplicates)
        .drop("count")
    )


def with_scored_flags(
    transitions: DataFrame, counter: CounterColumns = SCORES
) -> DataFrame:
    """Replace the ``previous_`` columns with ``home_scored`` and ``visiting_scored`` flags."""
    home, visiting = (flag(col(name) > col(f"previous_{name}")) for name in counter)
    flagged = transitions.withColumns(
        {"home_scored": home, "visiting_scored": visiting}
    )
    return flagged.drop(*(f"previous_{name}" for name in counter))


def with_scored_points(
    transitions: DataFrame, counter: CounterColumns = SCORES
) -> DataFrame:
    """Apply `with_scored_flags` and add the ``scored_point`` reached and a ``scored_first`` flag."""
    home, away = map(col, counter)
    scored_point = when(col("visiting_scored") == 1, away).otherwise(home)
    columns = {
        "scored_point": scored_point,
        "scored_first": _flag_for_scoring_side(home > away, away > home),
    }
    return with_scored_flags(transitions, counter).withColumns(columns)


def scored_and_won() -> Column:
    """Flag rows where a side that scored won the game. Requires the scored and outcome flags."""
    return _flag_for_scoring_side(col("home_win") == 1, col("visiting_win") == 1)


def scoring_events(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return scoring and outcome flags for each play with a score and a matching game.

    Duplicate rows are preserved.
    """
    transitions = with_scored_points(get_counter_transitions(plays))
    scores = _select_counter_rows(plays, SCORES)
    return join_lookup(
        transitions, outcomes(games), "game_id", skewed_like=scores
    ).select(
        *scores.columns,
        *OUTCOME_COLUMNS,
        "home_scored",
        "visiting_scored",
        scored_and_won().alias("scored_and_won"),
        "scored_point",
        "scored_first",
        (scored_and_won() * col("scored_first")).alias("scored_first_and_won"),
    )


def arrivals(
    plays: DataFrame,
    games: DataFrame,
    counter: CounterColumns = SCORES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return first-to-N plays with ``scored_and_won`` and the game columns listed in ``keep``."""
    # A duplicate row never increases the counter, so it is safe to deduplicate first.
    counter_rows = _select_counter_rows(plays, counter).distinct()
    transitions = with_scored_points(
        _with_previous_counters(counter_rows, counter), counter
    )
    first_to_n_plays = transitions.filter(col("scored_first") == 1)
    with_outcome = join_lookup(
        first_to_n_plays, outcomes(games, *keep), "game_id", skewed_like=counter_rows
    )
    return with_outcome.withColumn("scored_and_won", scored_and_won())


def win_rates(
    plays: DataFrame, games: DataFrame, counter: CounterColumns = SCORES
) -> DataFrame:
    """Return wins, non-wins and win percentage for the first side to reach N, ordered by N."""
    counts = _count_wins(arrivals(plays, games, counter), "scored_point")
    return with_win_pct(counts).orderBy("scored_point")


def compute_win_rates_by_season(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute `win_rates` by season and game type, by season, and overall, labeled by ``grain``."""
    group_cols = ["season_id", "game_type", "scored_point"]
    grain = (
        when(grouping("season_id") == 1, "all")
        .when(grouping("game_type") == 1, "season")
        .otherwise("season_type")
    )
    counts = (
        _count_wins(arrivals(plays, games, keep=group_cols[:2]), *group_cols)
        .groupingSets(
            [group_cols, ["season_id", "scored_point"], ["scored_point"]], *group_cols
        )
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in ("won_cnt", "no_won_cnt")),
        )
    )
    return with_win_pct(counts.select("grain", *group_cols, "won_cnt", "no_won_cnt"))


def compute_win_rates_by_team(
    plays: DataFrame, games: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute `win_rates` for each team, split by home and away.

    If both scores increase on one play, the point and the outcome are taken from the leading side.
    """

    def select_for_leader(home: Column, visiting: Column) -> Column:
        return when(col(HOME_SCORE) > col(AWAY_SCORE), home).otherwise(visiting)

    by_side = arrivals(plays, games, keep=["home_team_id", "visiting_team_id"]).select(
        select_for_leader(col("home_team_id"), col("visiting_team_id")).alias(
            "team_id"
        ),
        select_for_leader(lit("home"), lit("visiting")).alias("side"),
        greatest(*SCORES).alias("scored_point"),
        select_for_leader(col("home_win"), col("visiting_win")).alias("scored_and_won"),
    )
    group_cols = ["team_id", "side", "scored_point"]
    team_counts = _count_wins(by_side, *group_cols).join(
        get_latest_team_names(teams), "team_id", "left"
    )
    return with_win_pct(
        team_counts.select(*group_cols, "team_name", "won_cnt", "no_won_cnt")
    )


def compute_win_rate_standard_errors(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the win rate for each N and its standard error, clustered by game.

    A game-level bootstrap converges to the clustered variance of a ratio, which needs no
    replicates: the sum over games of (wins - rate * trials) squared, expanded here into three sums.
    """
    wins = col("won").cast("double")
    trials = col("tried").cast("double")
    rate = F.sum(wins) / F.sum(trials)
    residual_ss = (
        F.sum(wins * wins)
        - 2 * rate * F.sum(wins * trials)
        + rate * rate * F.sum(trials * trials)
    )
    return (
        arrivals(plays, games)
        .groupBy("game_id", "scored_point")
        .agg(F.sum("scored_and_won").alias("won"), count("*").alias("tried"))
        .groupBy("scored_point")
        .agg(
            F.sum("tried").alias("arrivals"),
            rate.alias("win_rate"),
            (sqrt(greatest(residual_ss, lit(0.0))) / F.sum(trials)).alias(
                "standard_error"
            ),
        )
    )


def with_win_pct(counts: DataFrame) -> DataFrame:
    wins = col("won_cnt")
    return counts.withColumn("win_pct", percent(wins, wins + col("no_won_cnt")))


def _select_counter_rows(plays: DataFrame, counter: CounterColumns) -> DataFrame:
    return plays.filter(isnotnull("game_id") & any_not_null(*counter)).select(
        *PLAY_KEY_COLUMNS, *counter
    )


def _with_previous_counters(
    counter_rows: DataFrame, counter: CounterColumns
) -> DataFrame:
    return with_previous(
        counter_rows, ["game_id"], PLAY_ORDER_COLUMNS, counter, default=0
    )


def _flag_for_scoring_side(
    home_condition: Column, visiting_condition: Column
) -> Column:
    home_scored = col("home_scored") == 1
    visiting_scored = col("visiting_scored") == 1
    return flag((home_scored & home_condition) | (visiting_scored & visiting_condition))


def _count_wins(first_to_n_plays: DataFrame, *group_cols: str) -> DataFrame:
    is_win = col("scored_and_won") == 1
    return first_to_n_plays.groupBy(*group_cols).agg(
        count_if(is_win).alias("won_cnt"), count_if(~is_win).alias("no_won_cnt")
    )
