"""Streaming jobs that each run until their input table is fully processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from rinkhouse.functions.conditions import any_not_null
from rinkhouse.schemas import SCORES
from rinkhouse.streaming import loads, monitors
from rinkhouse.streaming.runner import TableStreamSource, stream_table
from rinkhouse.warehouse import Warehouse


def stream_merge_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert response pages into the games table, handling out-of-order arrival."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    loads.merge_games(
        warehouse, _landing(spark, data_dir, "game_feed")
    ).awaitTermination()
    return warehouse.read("games")


def stream_stage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each game exactly once as fetched batches arrive."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    loads.stage_documents(
        warehouse, _landing(spark, data_dir, "fetched_batches")
    ).awaitTermination()
    return warehouse.read("document_origins").drop("element_index")


def stream_shred_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged documents into the play and roster tables and return a per-game summary."""
    warehouse = Warehouse.empty(spark)
    documents = _landing(spark, data_dir, "staged_documents")
    loads.shred_documents(warehouse, documents).awaitTermination()
    plays = warehouse.read("play_by_play").withColumn("is_play", lit(True))
    roster = warehouse.read("game_roster").withColumn("is_play", lit(False))
    return (
        plays.unionByName(roster, allowMissingColumns=True)
        .groupBy("game_id")
        .agg(
            count_if("is_play").alias("play_rows"),
            count_if(~col("is_play")).alias("roster_rows"),
            count_if(any_not_null(*SCORES)).alias("scored_rows"),
            F.max("play_sort_order").alias("max_sort_order"),
            count_distinct("player_id").alias("player_count"),
        )
    )


def stream_first_to_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the first-to-N win rates as plays arrive, including late-arriving plays."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    plays = _landing(spark, data_dir, "play_by_play")
    monitors.win_rates(warehouse, plays, warehouse.read("games")).awaitTermination()
    return warehouse.read("live_win_rates").orderBy("scored_point")


def stream_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each game's score, shots and period as plays arrive."""
    warehouse = Warehouse.empty(spark)
    monitors.scoreboard(
        warehouse, _landing(spark, data_dir, "play_by_play")
    ).awaitTermination()
    return monitors.SCOREBOARD_SINK.read(warehouse)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a running backfill's accepted, throttled, failed and invalid responses per hour."""
    warehouse = Warehouse.empty(spark)
    monitors.fetch_health(
        warehouse, _landing(spark, data_dir, "source_replies")
    ).awaitTermination()
    return monitors.FETCH_HEALTH_SINK.read(warehouse)


def _landing(spark: SparkSession, data_dir: str, table: str) -> TableStreamSource:
    return stream_table(Warehouse(spark, data_dir), table)
