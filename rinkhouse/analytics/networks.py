"""Graph analytics on the player assist and teammate networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, desc, explode, lit

from rinkhouse.analytics.play_stats import is_play_type
from rinkhouse.functions.conditions import all_not_null
from rinkhouse.operators.graphs import compute_shortest_distances, page_rank
from rinkhouse.schemas import ASSIST_COLUMNS, PLAY_KEY_COLUMNS, SCORER_COLUMN
from rinkhouse.sources.folders import materialize


def compute_assist_pagerank(plays: DataFrame) -> DataFrame:
    """Compute each player's assist count and PageRank, with edges from scorer to assister."""
    assist_pairs = (
        plays.filter(is_play_type("goal") & all_not_null("game_id", SCORER_COLUMN))
        .withColumn("target", explode(array(*ASSIST_COLUMNS)))
        .filter(col("target") != col(SCORER_COLUMN))
        .select(*PLAY_KEY_COLUMNS, col(SCORER_COLUMN).alias("source"), "target")
        .distinct()
    )
    edges = assist_pairs.groupBy("source", "target").agg(count("*").alias("weight"))
    edges = materialize(edges, "assists")
    assist_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("assists")
    )
    ranked = page_rank(edges).join(assist_counts, "node", "left").fillna(0, ["assists"])
    return ranked.select("node", "assists", "rank").toDF(
        "player_id", "assists", "influence"
    )


def compute_teammate_distances(
    roster: DataFrame, origin: int | None = None
) -> DataFrame:
    """Compute the shortest teammate path length from ``origin`` to each player, or null if none.

    The origin defaults to the player with the most games.
    """
    appearance_cols = ["player_id", "game_id", "team_id"]
    lineups = (
        roster.filter(all_not_null(*appearance_cols)).select(appearance_cols).distinct()
    )
    lineups = materialize(lineups, "lineups")
    players = lineups.groupBy("player_id").agg(
        count_distinct("game_id").alias("games_dressed")
    )
    if origin is None and (
        top_player := players.orderBy(desc("games_dressed"), "player_id").head()
    ):
        origin = top_player["player_id"]
    origin_id = lit(origin).cast("bigint")
    distances = compute_shortest_distances(
        lineups, "player_id", ["game_id", "team_id"], origin_id
    )
    return players.join(distances, "player_id", "left").select(
        "player_id",
        "games_dressed",
        origin_id.alias("origin_player_id"),
        col("distance").alias("separation"),
    )
