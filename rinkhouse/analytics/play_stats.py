"""Team statistics from plays: box scores, shot maps, score effects and penalty killing.

The plays table contains duplicate rows, so each job deduplicates it first. This also reduces skew
from hot games before any aggregation or join by game.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from rinkhouse.functions.conditions import all_not_null
from rinkhouse.functions.ordering import nulls_last_key
from rinkhouse.functions.times import elapsed_seconds
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.rows import union_all
from rinkhouse.operators.sequences import with_forward_fill
from rinkhouse.schemas import (
    AWAY_SCORE,
    COORDINATE_COLUMNS,
    HOME_SCORE,
    OWNER_TEAM_COLUMN,
    PLAY_KEY_COLUMNS,
    PLAY_TYPE_COLUMN,
    SCORES,
)

SHOTS_ON_GOAL = ("goal", "shot-on-goal")
UNBLOCKED_ATTEMPTS = (*SHOTS_ON_GOAL, "missed-shot")
SHOT_ATTEMPTS = (*UNBLOCKED_ATTEMPTS, "blocked-shot")


def is_play_type(*play_types: str) -> Column:
    return col(PLAY_TYPE_COLUMN).isin(*play_types)


def is_not_shootout() -> Column:
    return ~col("play_period_type").eqNullSafe("SO")


def play_elapsed_seconds() -> Column:
    return elapsed_seconds(col("play_period_num"), col("play_time_in_period"))


def box_scores(plays: DataFrame) -> DataFrame:
    """Return one row of totals per game and team, including shootouts."""
    play_types_by_stat = {
        "goals": ["goal"],
        "shots_on_goal": SHOTS_ON_GOAL,
        "shot_attempts": SHOT_ATTEMPTS,
        "hits": ["hit"],
        "faceoffs_won": ["faceoff"],
        "giveaways": ["giveaway"],
        "takeaways": ["takeaway"],
        "penalties": ["penalty"],
    }
    penalty_minutes = F.sum(when(is_play_type("penalty"), col("minutes")))
    return (
        plays.filter(all_not_null("game_id", OWNER_TEAM_COLUMN))
        .groupBy(
            *PLAY_KEY_COLUMNS, col(OWNER_TEAM_COLUMN).alias("team_id"), PLAY_TYPE_COLUMN
        )
        .agg(F.max("play_detail_duration").alias("minutes"))
        .groupBy("game_id", "team_id")
        .agg(
            *(
                count_if(is_play_type(*types)).alias(name)
                for name, types in play_types_by_stat.items()
            ),
            coalesce(penalty_minutes, lit(0)).alias("penalty_minutes"),
        )
    )


def compute_shot_grid(plays: DataFrame, cell_size: int = 5) -> DataFrame:
    """Compute the goal rate of unblocked attempts per square grid cell, normalized to one end."""
    x, y = map(col, COORDINATE_COLUMNS)

    def bin_coordinate(coordinate: Column) -> Column:
        normalized = when(x < 0, -coordinate).otherwise(coordinate)
        return normalized - pmod(normalized, lit(cell_size))

    attempts = (
        plays.filter(
            all_not_null("game_id", *COORDINATE_COLUMNS)
            & is_play_type(*UNBLOCKED_ATTEMPTS)
        )
        .select(*PLAY_KEY_COLUMNS, PLAY_TYPE_COLUMN, x, y)
        .distinct()
    )
    return _compute_goal_rates(
        attempts, bin_coordinate(x).alias("cell_x"), bin_coordinate(y).alias("cell_y")
    )


def shots_by_lead(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate each team's shot attempts and goals by its lead just before the attempt.

    Attempts and scores are unioned into one timeline per game and the score is forward-filled,
    which performs an as-of join without generating row pairs.
    """
    position_cols = ["game_id", "play_sort_order"]
    valid_plays = plays.filter(all_not_null(*position_cols))
    attempts = (
        valid_plays.filter(is_play_type(*SHOT_ATTEMPTS) & isnotnull(OWNER_TEAM_COLUMN))
        .select(
            *PLAY_KEY_COLUMNS, col(OWNER_TEAM_COLUMN).alias("team_id"), PLAY_TYPE_COLUMN
        )
        .distinct()
    )
    latest_score = F.max(nulls_last_key("play_event_id", *SCORES))
    scores = (
        valid_plays.filter(all_not_null(*SCORES))
        .groupBy(position_cols)
        .agg((latest_score[HOME_SCORE] - latest_score[AWAY_SCORE]).alias("home_lead"))
    )
    # Score rows have a null team and sort after attempts at the same position, so a goal is never
    # included in its own lead.
    order_cols = ["play_sort_order", "team_id", "play_event_id"]
    timeline = with_forward_fill(
        union_all([attempts, scores]), ["game_id"], order_cols, "home_lead"
    )

    team = col("team_id")
    home_lead = coalesce("latest_home_lead", lit(0))
    lead = when(team == col("home_team_id"), home_lead).otherwise(-home_lead)
    matchups = games.select("game_id", "home_team_id", "visiting_team_id")
    matched_attempts = join_lookup(
        timeline, matchups, "game_id", skewed_like=attempts
    ).filter((team == col("home_team_id")) | (team == col("visiting_team_id")))
    return _compute_goal_rates(matched_attempts, team, lead.alias("goal_lead"))


def penalty_kills(plays: DataFrame, games: DataFrame, minutes: int = 2) -> DataFrame:
    """Compute the share of ``minutes``-long penalties with no goal against, by season and team.

    Goals are aggregated to one row per game and second, then range-joined to penalties using time
    buckets of the penalty's length. Each penalty is compared with at most two buckets of seconds,
    regardless of the game's size.
    """
    penalty_seconds = minutes * 60

    def get_bucketed_plays(condition: Column) -> DataFrame:
        return (
            plays.filter(condition & all_not_null("game_id", OWNER_TEAM_COLUMN))
            .select(
                *PLAY_KEY_COLUMNS,
                col(OWNER_TEAM_COLUMN).alias("team_id"),
                play_elapsed_seconds().alias("second"),
            )
            .filter(isnotnull("second"))
            .withColumn("stretch", col("second") - pmod("second", lit(penalty_seconds)))
        )

    penalties = (
        get_bucketed_plays(
            is_play_type("penalty") & (col("play_detail_duration") == minutes)
        )
        .distinct()
        .groupBy("game_id", "team_id", "stretch", "second")
        .agg(count("*").alias("penalties"))
    )
    # Another team scored if and only if the min or max scoring team differs from the penalized one.
    goal_struct = struct("second", "least_team", "greatest_team")
    candidate_goals = (
        get_bucketed_plays(is_play_type("goal"))
        .groupBy("game_id", "stretch", "second")
        .agg(
            F.min("team_id").alias("least_team"),
            F.max("team_id").alias("greatest_team"),
        )
        .withColumn(
            "stretch", explode(array("stretch", col("stretch") - penalty_seconds))
        )
        .groupBy("game_id", "stretch")
        .agg(collect_list(goal_struct).alias("goals"))
    )

    def is_conceded_during_penalty(goal: Column) -> Column:
        team = col("team_id")
        is_opponent_goal = (goal["least_team"] != team) | (
            goal["greatest_team"] != team
        )
        return is_opponent_goal & (goal["second"] - col("second")).between(
            1, penalty_seconds
        )

    failed_kills = when(
        exists("goals", is_conceded_during_penalty), col("penalties")
    ).otherwise(0)
    return (
        penalties.join(candidate_goals, ["game_id", "stretch"], "left")
        .groupBy("game_id", "team_id")
        .agg(
            F.sum("penalties").alias("penalties"), F.sum(failed_kills).alias("conceded")
        )
        .join(games.select("game_id", "season_id"), "game_id")
        .groupBy("season_id", "team_id")
        .agg(F.sum("penalties").alias("penalties"), F.sum("conceded").alias("conceded"))
        .withColumn(
            "kill_rate", (col("penalties") - col("conceded")) / col("penalties")
        )
    )


def _compute_goal_rates(attempts: DataFrame, *group_cols: Column) -> DataFrame:
    return (
        attempts.groupBy(*group_cols)
        .agg(
            count("*").alias("attempts"), count_if(is_play_type("goal")).alias("goals")
        )
        .withColumn("goal_rate", col("goals") / col("attempts"))
    )
