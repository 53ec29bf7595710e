"""Approximate aggregates using fixed-size, mergeable sketches to avoid shuffling raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from rinkhouse.analytics.play_stats import is_not_shootout, play_elapsed_seconds
from rinkhouse.functions.conditions import all_not_null
from rinkhouse.operators.joins import join_lookup
from rinkhouse.schemas import AWAY_SCORE, HOME_SCORE, PLAY_KEY_COLUMNS, SCORES

SKETCH_BITS = 14
"""HyperLogLog with 2**14 registers has a standard error of 0.8%."""
QUANTILE_ACCURACY = 1000
"""The relative rank error of a quantile is at most ``1 / QUANTILE_ACCURACY``."""


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null and null counts and approximate cardinality in one scan."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("filled_rows"),
            hll_sketch_estimate(hll_sketch_agg(name, SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )
        for name in df.columns
    )
    # Hash first to support every data type and to count empty strings, which the sketch skips.
    hash_cols = (
        when(isnotnull(name), xxhash64(name)).alias(name) for name in df.columns
    )
    hashed_df = df.select(*hash_cols)
    totals = hashed_df.agg(count("*").alias("rows"), array(*profiles).alias("profiles"))
    return totals.select("rows", inline("profiles")).select(
        "column_name",
        "filled_rows",
        (col("rows") - col("filled_rows")).alias("null_rows"),
        "approx_distinct",
    )


def estimate_distinct_players(roster: DataFrame, games: DataFrame) -> DataFrame:
    """Count roster rows and estimate distinct players by season and team, by season and overall."""
    grain = (
        when(grouping("season_id") == 1, "all")
        .when(grouping("team_id") == 1, "season")
        .otherwise("season_team")
    )
    appearance_cols = ("game_id", "team_id", "player_id")
    roster_rows = roster.filter(all_not_null(*appearance_cols)).select(*appearance_cols)
    game_seasons = games.filter(isnotnull("season_id")).select("game_id", "season_id")
    return (
        join_lookup(roster_rows, game_seasons, "game_id")
        .groupBy("season_id", "team_id")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("player_id", SKETCH_BITS).alias("players"),
        )
        .rollup("season_id", "team_id")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("roster_rows"),
            hll_sketch_estimate(hll_union_agg("players")).alias("approx_players"),
        )
        .select("grain", "season_id", "team_id", "roster_rows", "approx_players")
    )


def estimate_goal_time_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 of elapsed seconds for the nth goal of a game."""
    goal_number = (col(HOME_SCORE) + col(AWAY_SCORE)).alias("goal_number")
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "second", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        plays.filter(all_not_null("game_id", *SCORES) & is_not_shootout())
        .select(*PLAY_KEY_COLUMNS, goal_number, play_elapsed_seconds().alias("second"))
        .filter(isnotnull("second"))
        .distinct()
        .groupBy("goal_number")
        .agg(
            count("*").alias("goals"),
            *(
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )
