"""Freshness check for staged documents that were fetched before their game ended."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct

from rinkhouse.operators.shred import parse_json_column
from rinkhouse.schemas import DOCUMENT_ID, DOCUMENT_JSON_COLUMN, PLAYS_KEY, is_finished


def find_stale_games(
    games: DataFrame, end_reports: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return finished games whose staged documents were all retrieved before the game ended.

    The end time is the latest ``end_dtm`` in ``end_reports``, falling back to when the game was
    recorded as finished. ``play_count`` comes from the latest document, with ties broken by the
    highest play count.
    """
    parsed, document = parse_json_column(documents, DOCUMENT_JSON_COLUMN)
    version = struct("retrieve_dtm", document[PLAYS_KEY].count().alias("play_count"))
    latest_versions = (
        parsed.select(DOCUMENT_ID.read(document), version.alias("copy"))
        .groupBy("game_id")
        .agg(F.max("copy").alias("last"), count("*").alias("copies"))
    )
    end_times = end_reports.groupBy("game_id").agg(F.max("end_dtm").alias("reported"))
    return (
        games.filter(is_finished())
        .join(latest_versions, "game_id")
        .join(end_times, "game_id", "left")
        .select(
            "game_id",
            coalesce("reported", "update_dtm").alias("end_dtm"),
            isnotnull("reported").alias("end_known"),
            col("last.retrieve_dtm").alias("last_retrieve_dtm"),
            "copies",
            "last.play_count",
        )
        .filter(col("last_retrieve_dtm") < col("end_dtm"))
    )
