"""Per-game player statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from rinkhouse.analytics.play_stats import is_not_shootout
from rinkhouse.functions.conditions import all_not_null
from rinkhouse.functions.ordering import descending_timestamp_key, nulls_last_key
from rinkhouse.operators.joins import join_lookup
from rinkhouse.schemas import ASSIST_COLUMNS, PLAY_KEY_COLUMNS, SCORER_COLUMN
from rinkhouse.sources.folders import materialize

STAT_PLAYER_COLUMNS = {
    "goals": (SCORER_COLUMN,),
    "assists": ASSIST_COLUMNS,
    "shot_attempts": ("play_detail_shooting_player_id", SCORER_COLUMN),
    "hits": ("play_detail_hitting_player_id",),
    "faceoffs_won": ("play_detail_winning_player_id",),
    "faceoffs_lost": ("play_detail_losing_player_id",),
    "penalties": ("play_detail_committed_by_player_id",),
    "penalties_drawn": ("play_detail_drawn_by_player_id",),
}
"""Maps each stat to the play columns that identify the players credited with it."""


def game_logs(plays: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per game and player who is on its roster (``dressed``) or in its plays.

    Only the latest revision of each play is counted, and shootouts are excluded. The team comes
    from the player's latest roster row.
    """
    latest_team = min_by(
        "team_id",
        struct(descending_timestamp_key("create_dtm"), nulls_last_key("team_id")),
    )
    dressed_players = (
        roster.filter(all_not_null("game_id", "player_id"))
        .groupBy("game_id", "player_id")
        .agg(latest_team.alias("team_id"), lit(True).alias("dressed"))
    )
    stat_conditions = {
        name: col("credit") == index for index, name in enumerate(STAT_PLAYER_COLUMNS)
    }
    counts = (
        _get_player_credits(_get_latest_play_rows(plays.filter(isnotnull("game_id"))))
        .groupBy("game_id", "player_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in stat_conditions.items()
            ),
            F.sum(when(stat_conditions["penalties"], col("minutes"))).alias(
                "penalty_minutes"
            ),
        )
    )
    logs = dressed_players.join(counts, ["game_id", "player_id"], "full_outer")
    return logs.fillna({"dressed": False, **dict.fromkeys(counts.columns[2:], 0)})


def _get_latest_play_rows(plays: DataFrame) -> DataFrame:
    """Return the non-shootout rows of each play's latest revision, with the play's ``minutes``.

    The lookup table holds only the few plays whose rows differ in timestamp or duration.
    """
    created_at = col("create_dtm")
    duration = col("play_detail_duration")
    version = struct(created_at, when(is_not_shootout(), duration).alias("minutes"))
    keyed_plays = plays.withColumn("play", struct(*PLAY_KEY_COLUMNS))
    revised_plays = (
        keyed_plays.groupBy("play")
        .agg(F.max(version).alias("last"), F.min(version).alias("first"))
        .filter(col("last") != col("first"))
    )
    revised_plays = materialize(revised_plays.drop("first"), "revised-plays")
    player_cols = dict.fromkeys(
        column for columns in STAT_PLAYER_COLUMNS.values() for column in columns
    )
    projected = keyed_plays.filter(is_not_shootout()).select(
        "play", created_at, duration, *player_cols
    )
    return (
        join_lookup(projected, revised_plays, "play", "left")
        .filter(isnull("last") | (created_at == col("last.create_dtm")))
        .select(
            "play.*", *player_cols, coalesce("last.minutes", duration).alias("minutes")
        )
    )


def _get_player_credits(plays: DataFrame) -> DataFrame:
    """Unpivot plays into distinct rows per play, player and ``credit`` (the stat's index)."""
    credit_structs = (
        struct(lit(index).alias("credit"), col(column).alias("player_id"))
        for index, columns in enumerate(STAT_PLAYER_COLUMNS.values())
        for column in columns
    )
    unpivoted = plays.select(
        *PLAY_KEY_COLUMNS, "minutes", inline(array(*credit_structs))
    )
    return unpivoted.filter(isnotnull("player_id")).distinct()
