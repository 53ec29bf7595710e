"""Data quality checks for the running scores used by the first-to-N analytics."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    isnotnull,
    least,
    try_subtract,
    when,
)

from rinkhouse.functions.conditions import all_not_null, any_not_null
from rinkhouse.functions.ordering import nulls_last_key
from rinkhouse.operators.sequences import with_previous, with_run_number
from rinkhouse.schemas import (
    AWAY_SCORE,
    HOME_SCORE,
    PLAY_KEY_COLUMNS,
    PLAY_ORDER_COLUMNS,
    SCORES,
)

_ANOMALY_COUNT_COLUMNS = (
    "one_score_rows",
    "fell_rows",
    "unchanged_rows",
    "both_rose_rows",
    "jump_rows",
)


def reconcile_scores(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compare each game's last running score with its final score and assign a ``verdict``.

    A shootout adds one to the winner's final score but leaves the running scores tied.
    """
    last_scores = (
        plays.filter(all_not_null(*SCORES))
        .groupBy("game_id")
        .agg(
            F.max(nulls_last_key(*PLAY_ORDER_COLUMNS, *SCORES)).alias("last"),
            bool_or(col("period_type") == "SO").alias("had_shootout"),
        )
    )
    last_home = col("last")[HOME_SCORE]
    last_away = col("last")[AWAY_SCORE]
    final_home = col("home_score")
    final_away = col("visiting_score")
    has_one_extra_goal = (least(final_home, final_away) == last_home) & (
        try_subtract(greatest(final_home, final_away), last_home) == 1
    )
    verdict = (
        when(final_home.isNull() | final_away.isNull(), "no_final")
        .when((final_home == last_home) & (final_away == last_away), "match")
        .when(
            col("had_shootout") & (last_home == last_away) & has_one_extra_goal,
            "shootout",
        )
        .otherwise("mismatch")
    )
    return games.join(last_scores, "game_id").select(
        "game_id",
        final_home,
        final_away,
        last_home.alias("last_home_score"),
        last_away.alias("last_away_score"),
        verdict.alias("verdict"),
    )


def sequence_anomalies(plays: DataFrame) -> DataFrame:
    """Count anomalies by type for games whose score does not increase one goal at a time."""
    distinct_rows = (
        plays.filter(isnotnull("game_id") & any_not_null(*SCORES))
        .groupBy(*PLAY_KEY_COLUMNS, *SCORES)
        .agg(count("*").alias("copies"))
        .withColumn("has_both", all_not_null(*SCORES))
    )
    lagged = with_previous(
        distinct_rows, ["game_id", "has_both"], PLAY_ORDER_COLUMNS, SCORES, default=0
    )
    home_delta, away_delta = (
        col(name).cast("decimal(20,0)") - col(f"previous_{name}") for name in SCORES
    )
    category = (
        when(~col("has_both"), "one_score_rows")
        .when((home_delta < 0) | (away_delta < 0), "fell_rows")
        .when((home_delta == 0) & (away_delta == 0), "unchanged_rows")
        .when((home_delta > 0) & (away_delta > 0), "both_rose_rows")
        .when((home_delta > 1) | (away_delta > 1), "jump_rows")
        .otherwise("regular_rows")
    )
    # Duplicates sort directly after the original row, so they never change the score.
    duplicate_category = when(col("has_both"), "unchanged_rows").otherwise(
        "one_score_rows"
    )
    count_exprs = (
        F.sum(
            when(col("kind") == name, 1).otherwise(0)
            + when(duplicate_category == name, col("copies") - 1).otherwise(0)
        ).alias(name)
        for name in (*_ANOMALY_COUNT_COLUMNS, "regular_rows")
    )
    counts_by_game = (
        lagged.withColumn("kind", category).groupBy("game_id").agg(*count_exprs)
    )
    return counts_by_game.filter(greatest(*_ANOMALY_COUNT_COLUMNS) > 0)


def sessions(plays: DataFrame) -> DataFrame:
    """Sessionize each game's plays, starting a new session whenever the period decreases.

    The period never decreases in a real game, but scoring consoles record many sessions under one
    default game id. The returned sort order ranges distinguish those sessions. Plays with a null
    sort order or period cannot be assigned to a session and are excluded.
    """
    period_column = "play_period_num"
    valid_plays = plays.filter(
        all_not_null("game_id", "play_sort_order", period_column)
    ).select(*PLAY_KEY_COLUMNS, period_column)
    return (
        with_run_number(
            valid_plays.distinct(),
            ["game_id"],
            PLAY_ORDER_COLUMNS,
            period_column,
            continues=operator.le,
        )
        .groupBy("game_id", col("run_number").alias("session_no"))
        .agg(
            F.min("play_sort_order").alias("first_sort_order"),
            F.max("play_sort_order").alias("last_sort_order"),
            F.max(period_column).alias("last_period"),
            count("*").alias("plays"),
        )
    )
