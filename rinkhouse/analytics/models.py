"""Machine learning models for win probability, expected goals and playing styles.

The two predictive models train on two thirds of the games and score the held-out third. Examples
with identical features are aggregated before training, so each iteration reads a small weighted
table instead of the full plays table.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    lower,
    posexplode,
    sqrt,
    tanh,
    trim,
    zeroifnull,
)

from rinkhouse.analytics.leads import get_final_outcomes
from rinkhouse.analytics.play_stats import UNBLOCKED_ATTEMPTS, is_play_type
from rinkhouse.functions.conditions import all_not_null, flag
from rinkhouse.functions.times import (
    PERIOD_SECONDS,
    REGULATION_PERIODS,
    parse_clock_seconds,
)
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.logistic import fit_logistic
from rinkhouse.schemas import (
    AWAY_SCORE,
    COORDINATE_COLUMNS,
    HOME_SCORE,
    PLAY_KEY_COLUMNS,
    SCORES,
)
from rinkhouse.session import run_concurrently
from rinkhouse.sources.folders import materialize

LEAD_SCALE = 6
"""Scale of the tanh applied to the lead, which saturates well beyond this many goals."""
NET_X = 89
DISTANCE_SCALE = 100
SMOOTHING_ATTEMPTS = 50
"""Pseudo-count used to shrink each shot type's goal rate toward the overall rate."""

STYLE_FEATURE_COLUMNS = {
    "shot_share": "play_detail_shooting_player_id",
    "hit_share": "play_detail_hitting_player_id",
    "faceoff_share": "play_detail_winning_player_id",
    "penalty_share": "play_detail_committed_by_player_id",
}
KMEANS_SEEDS = (1, 2)


def is_held_out() -> Column:
    return col("game_id") % 3 == 0


def predict_win_probabilities(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Predict the home win probability for each score situation in the held-out games."""
    situation_cols = ["game_id", "play_period_num", "play_time_in_period", *SCORES]
    distinct_situations = (
        plays.filter(all_not_null("game_id", *SCORES)).select(situation_cols).distinct()
    )
    with_outcome = join_lookup(
        distinct_situations, get_final_outcomes(games), "game_id"
    )
    situations = with_outcome.select(*situation_cols, col("home_win").alias("home_won"))
    lead = col(HOME_SCORE).cast("double") - col(AWAY_SCORE)
    featurized = situations.withColumns(
        {
            "lead": LEAD_SCALE * tanh(lead / LEAD_SCALE),
            "minutes_left": _regulation_minutes_left(),
        }
    )
    # Weight all games equally. After the count, a game has at most one row per lead and minute.
    sample_weight = col("count") / F.sum("count").over(Window.partitionBy("game_id"))
    train_df = (
        featurized.filter(~is_held_out())
        .groupBy("game_id", "lead", "minutes_left", "home_won")
        .count()
        .withColumn("weight", sample_weight)
        .groupBy("lead", "minutes_left", "home_won")
        .agg(F.sum("weight").alias("weight"))
    )
    # The standard deviation of the remaining goals scales with the square root of the time left.
    features = [col("lead") / sqrt(col("minutes_left") + 2), col("lead")]
    probability = fit_logistic(
        materialize(train_df, "situations"), features, "home_won"
    )
    holdout_df = featurized.filter(is_held_out())
    return holdout_df.select(
        *situations.columns, probability.alias("home_win_probability")
    )


def predict_goal_probabilities(plays: DataFrame) -> DataFrame:
    """Predict the goal probability for each unblocked shot attempt in the held-out games."""
    shot_type_col = "play_detail_shot_type"
    attempts = (
        plays.filter(
            all_not_null("game_id", *COORDINATE_COLUMNS)
            & is_play_type(*UNBLOCKED_ATTEMPTS)
        )
        .select(
            *PLAY_KEY_COLUMNS,
            *COORDINATE_COLUMNS,
            shot_type_col,
            flag(is_play_type("goal")).alias("is_goal")
        )
        .distinct()
    )
    x, y = (F.abs(col(name).cast("double")) for name in COORDINATE_COLUMNS)
    normalized_shot_type = coalesce(lower(trim(shot_type_col)), lit(""))
    featurized = attempts.withColumns(
        {"depth": NET_X - x, "width": y, "technique": normalized_shot_type}
    )
    grouped = featurized.filter(~is_held_out()).groupBy(
        "depth", "width", "technique", "is_goal"
    )
    train_df = materialize(grouped.agg(count("*").alias("weight")), "attempts")
    shot_type_encodings = materialize(_target_encode_shot_types(train_df), "shot-types")

    def with_shot_type_encoding(df: DataFrame) -> DataFrame:
        return join_lookup(df, shot_type_encodings, "technique", "left")

    distance = hypot("depth", "width")
    features = [
        log1p(distance),
        tanh(distance / DISTANCE_SCALE),
        atan2("width", "depth"),
        zeroifnull("edge"),
    ]
    probability = fit_logistic(with_shot_type_encoding(train_df), features, "is_goal")
    holdout_df = with_shot_type_encoding(featurized.filter(is_held_out()))
    return holdout_df.select(*attempts.columns, probability.alias("goal_probability"))


def cluster_playing_styles(
    plays: DataFrame, min_actions: int = 5, num_styles: int = 4
) -> DataFrame:
    """Assign each player a k-means ``style`` from their shot, hit, faceoff and penalty shares."""
    roles = posexplode(array(*STYLE_FEATURE_COLUMNS.values())).alias(
        "role", "player_id"
    )
    shares = (
        avg(flag(col("role") == i)).alias(name)
        for i, name in enumerate(STYLE_FEATURE_COLUMNS)
    )
    players = (
        plays.filter(isnotnull("game_id"))
        .select(*PLAY_KEY_COLUMNS, roles)
        .filter(isnotnull("player_id"))
        .distinct()
        .groupBy("player_id")
        .agg(count("*").alias("actions"), *shares)
        .filter(col("actions") >= min_actions)
    )
    players = materialize(players, "player-shares")
    if players.isEmpty():
        return players.withColumn("style", lit(0))
    featurized = players.withColumn(
        "features", array_to_vector(array(*STYLE_FEATURE_COLUMNS))
    )
    estimators = (
        KMeans(k=num_styles, seed=seed, predictionCol="style") for seed in KMEANS_SEEDS
    )
    models = run_concurrently(
        plays.sparkSession, *(partial(kmeans.fit, featurized) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(featurized).drop("features")


def _target_encode_shot_types(train_df: DataFrame) -> DataFrame:
    """Encode each shot type as its smoothed log odds of scoring minus the overall log odds."""
    goals = F.sum(col("weight") * col("is_goal"))
    attempts = F.sum("weight")
    prior_rate = lit(train_df.agg((goals + 0.5) / (attempts + 1)).first()[0] or 0.5)
    smoothed_rate = (goals + SMOOTHING_ATTEMPTS * prior_rate) / (
        attempts + SMOOTHING_ATTEMPTS
    )
    log_odds_ratio = ln(smoothed_rate / (1 - smoothed_rate)) - ln(
        prior_rate / (1 - prior_rate)
    )
    return train_df.groupBy("technique").agg(log_odds_ratio.alias("edge"))


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(lit(low), least(value, lit(high)))


def _regulation_minutes_left() -> Column:
    """Return whole minutes left in regulation, imputing the midpoint for a null period or clock."""
    period = _clamp(coalesce("play_period_num", lit(2)), 1, REGULATION_PERIODS + 1)
    clock = coalesce(
        parse_clock_seconds(col("play_time_in_period")), lit(PERIOD_SECONDS // 2)
    )
    seconds_left = (REGULATION_PERIODS + 1 - period) * PERIOD_SECONDS - clock
    return greatest(floor(seconds_left / 60), lit(0))
