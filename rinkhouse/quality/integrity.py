"""Referential integrity checks across tables and layers, where no constraints are enforced."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from rinkhouse.functions.conditions import all_not_null
from rinkhouse.operators.rows import create_placeholder_rows, union_all
from rinkhouse.schemas import OWNER_TEAM_COLUMN, PLAYOFFS, REGULAR_SEASON, is_finished


class TableKey(NamedTuple):
    """A table's single-column or two-column key."""

    table: str
    first: str
    second: str | None = None


_TEAM = TableKey("teams", "team_id")
_GAME = TableKey("games", "game_id")

FOREIGN_KEYS: dict[str, tuple[TableKey, TableKey]] = {
    "game_season": (TableKey("games", "season_id"), TableKey("seasons", "season_id")),
    "game_home_team": (TableKey("games", "home_team_id"), _TEAM),
    "game_visiting_team": (TableKey("games", "visiting_team_id"), _TEAM),
    "play_game": (TableKey("play_by_play", "game_id"), _GAME),
    "roster_game": (TableKey("game_roster", "game_id"), _GAME),
    "play_team": (TableKey("play_by_play", OWNER_TEAM_COLUMN), _TEAM),
    "roster_team": (TableKey("game_roster", "team_id"), _TEAM),
    "play_scorer": (
        TableKey("play_by_play", "game_id", "play_detail_scoring_player_id"),
        TableKey("game_roster", "game_id", "player_id"),
    ),
}
"""Maps each foreign key name to its (child key, parent key) pair."""


def count_orphans(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Count checked and orphaned child rows per foreign key. ``read_table`` loads a table by name.

    Child and parent keys are matched in one aggregation instead of one join per foreign key, so
    hot keys are partially aggregated before the shuffle.
    """
    child_keys = _collect_relationship_keys(
        read_table, ((name, child) for name, (child, _) in FOREIGN_KEYS.items())
    )
    parent_keys = _collect_relationship_keys(
        read_table, ((name, parent) for name, (_, parent) in FOREIGN_KEYS.items())
    )
    placeholders = create_placeholder_rows(
        child_keys.sparkSession, "link", FOREIGN_KEYS
    )
    is_orphan = (col("children") > 0) & (col("parents") == 0)
    tagged_keys = [
        child_keys.withColumn("child", lit(1)),
        parent_keys.withColumn("parent", lit(1)),
    ]
    return (
        union_all([*tagged_keys, placeholders])
        .groupBy("link", "first", "second")
        .agg(count("child").alias("children"), count("parent").alias("parents"))
        .groupBy("link")
        .agg(
            F.sum("children").alias("checked_rows"),
            F.sum(when(is_orphan, col("children")).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def compute_layer_coverage(
    games: DataFrame, staged_ids: DataFrame, plays: DataFrame, roster: DataFrame
) -> DataFrame:
    """Count finished games that are staged, curated, both or neither, by season and game type."""
    layers = {"staged": staged_ids, "curated": plays, "rostered": roster}
    layer_flags = (
        union_all(
            df.select("game_id", lit(1).alias(name)) for name, df in layers.items()
        )
        .groupBy("game_id")
        .agg(*(F.max(name).alias(name) for name in layers))
    )
    is_staged, is_curated, has_roster = map(isnotnull, layers)
    return (
        games.filter(is_finished())
        .join(layer_flags, "game_id", "left")
        .groupBy("season_id", "game_type")
        .agg(
            count("*").alias("eligible_games"),
            count_if(is_staged & ~is_curated).alias("staged_only"),
            count_if(is_curated & ~is_staged).alias("curated_only"),
            count_if(is_staged & is_curated).alias("in_both"),
            count_if(~is_staged & ~is_curated).alias("in_neither"),
            count_if(is_curated & ~has_roster).alias("curated_without_roster"),
        )
    )


def check_season_completeness(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return expected, stored and missing counts of regular-season and playoff games per season.

    Seasons present in only one of the two tables are included.
    """
    total_columns = {
        REGULAR_SEASON: "total_regular_season_games",
        PLAYOFFS: "total_playoff_games",
    }
    expected_counts = union_all(
        seasons.select("season_id", lit(game_type).cast("bigint"), total_column).toDF(
            "season_id", "game_type", "announced_games"
        )
        for game_type, total_column in total_columns.items()
    )
    stored_counts = (
        games.filter(isnotnull("season_id") & col("game_type").isin(*total_columns))
        .groupBy("season_id", "game_type")
        .agg(count("*").alias("stored_games"))
    )
    return (
        expected_counts.join(stored_counts, ["season_id", "game_type"], "full_outer")
        .fillna(0, ["stored_games"])
        .withColumn("missing_games", col("announced_games") - col("stored_games"))
    )


def _collect_relationship_keys(
    read_table: Callable[[str], DataFrame], named_keys: Iterable[tuple[str, TableKey]]
) -> DataFrame:
    """Return a ``link, first, second`` row for every non-null key, scanning each table once."""
    structs_by_table: dict[str, list] = {}
    for name, key in named_keys:
        second = col(key.second) if key.second else lit(0)
        key_struct = struct(
            lit(name).alias("link"),
            col(key.first).alias("first"),
            second.alias("second"),
        )
        structs_by_table.setdefault(key.table, []).append(key_struct)
    key_dfs = (
        read_table(table).select(inline(array(*structs)))
        for table, structs in structs_by_table.items()
    )
    return union_all(key_dfs).filter(all_not_null("first", "second"))
