"""Lightweight views of the raw feeds and staged documents, and previews of load results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col, count, desc, to_json

from rinkhouse.functions.json import JsonPath
from rinkhouse.loads import merges
from rinkhouse.loads.backfill import classify_responses
from rinkhouse.loads.plays import roster_rows
from rinkhouse.loads.snapshots import (
    GAMES,
    SEASONS,
    TEAMS,
    Feed,
    get_latest_pages,
    shred_pages,
    parse_valid_pages,
)
from rinkhouse.operators.profile import profile_key_positions
from rinkhouse.operators.shred import Field, flatten, parse_json_column, shred
from rinkhouse.operators.upsert import (
    SkipCondition,
    deduplicate_consistent_keys,
    find_pending_upserts,
)
from rinkhouse.schemas import (
    DOCUMENT_ID,
    DOCUMENT_JSON_COLUMN,
    PLAYS_KEY,
    ROSTER_KEY,
    TABLE_SCHEMAS,
)
from rinkhouse.warehouse import Warehouse


def game_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data array of every valid games response."""
    return _pages(spark, data_dir, GAMES)


def team_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data array of every valid teams response."""
    return _pages(spark, data_dir, TEAMS)


def season_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data array of every valid seasons response."""
    return _pages(spark, data_dir, SEASONS)


def archive_game_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all games pages, since staging keeps only the latest; return counts per retrieval."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    archive = warehouse.table("game_page_archive", TABLE_SCHEMAS[GAMES.staging])
    archive.append(parse_valid_pages(warehouse.read(GAMES.responses)))
    aggregates = count("*").alias("pages"), F.sum(JsonPath("elements").length()).alias(
        "elements"
    )
    return archive.read().groupBy("retrieve_dtm").agg(*aggregates)


def archive_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the games from all snapshots to an archive table with the curated games schema."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    rows = shred_pages(parse_valid_pages(warehouse.read(GAMES.responses)), GAMES)
    return warehouse.table("game_row_archive", TABLE_SCHEMAS[GAMES.name]).replace(rows)


def reload_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the games table with the latest snapshot, dropping games no longer in the feed."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    rows = shred_pages(get_latest_pages(warehouse.read(GAMES.responses)), GAMES)
    return warehouse.table(GAMES.name).replace(
        deduplicate_consistent_keys(rows, [GAMES.key])
    )


def merge_game_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest games snapshot, updating rows where any field differs, not just state."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return merges.merge_games(
        warehouse, get_latest_pages(warehouse.read(GAMES.responses)), merges.same_game
    )


def games_due_for_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the latest snapshot that match no stored game on both id and state."""
    return _find_rows_to_merge(Warehouse(spark, data_dir), GAMES, merges.same_state)


def seasons_due_for_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the latest snapshot whose season is not already stored as closed."""
    return _find_rows_to_merge(
        Warehouse(spark, data_dir), SEASONS, merges.season_closed
    )


def game_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's start time as raw text and as a timezone-naive timestamp, plus its date."""
    fields = [
        Field("game_id", "id"),
        Field("start_text", "easternStartTime", "string"),
        Field("eastern_start_dtm", "easternStartTime", "timestamp_ntz"),
        Field("game_date", "gameDate", "date"),
    ]
    pages = parse_valid_pages(Warehouse(spark, data_dir).read(GAMES.responses))
    return shred(pages, JsonPath("elements"), fields, ["response_id"])


def preview_documents(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """Return the most recently staged documents."""
    documents = Warehouse(spark, data_dir).table("staged_documents").read()
    newest_first = desc("document_id")
    latest_ids = documents.select("document_id").orderBy(newest_first).limit(rows)
    is_recent = col("document_id") >= latest_ids.agg(F.min("document_id")).first()[0]
    return documents.filter(is_recent).drop("staged_game_id").orderBy(newest_first)


def document_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the game id, season and game type from each staged document."""
    parsed, document = _parse_staged_documents(spark, data_dir)
    fields = [DOCUMENT_ID, Field("season_id", "season"), Field("game_type", "gameType")]
    return parsed.select("document_id", *(field.read(document) for field in fields))


def document_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each staged document's teams and arena, which are not loaded into a curated table."""
    parsed, document = _parse_staged_documents(spark, data_dir)
    fields = [
        Field("home_team_id", "homeTeam.id"),
        Field("away_team_id", "awayTeam.id"),
        Field("arena", "arena.default", "string"),
    ]
    return parsed.select("document_id", *(field.read(document) for field in fields))


def opening_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each staged document's first play, whose type indicates the level of tracking."""
    parsed, document = _parse_staged_documents(spark, data_dir)
    fields = [
        Field("sort_order", "sortOrder"),
        Field("play_type", "typeDescKey", "string"),
    ]
    return parsed.select(
        "document_id", *(field.read(document[PLAYS_KEY][0]) for field in fields)
    )


def document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged documents by their set of top-level keys."""
    parsed, document = _parse_staged_documents(spark, data_dir)
    root_keys = array_join(document.keys(), ",").alias("root_keys")
    return parsed.groupBy(root_keys).agg(count("*").alias("document_count"))


def raw_roster_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the staged documents into one row per roster spot, with the spot's key count."""
    parsed, document = _parse_staged_documents(spark, data_dir)
    spots, spot = flatten(parsed, document[ROSTER_KEY], ["document_id", "retrieve_dtm"])
    player_id = spot["playerId"].cast("bigint").alias("player_id")
    key_count = array_size(spot.keys()).alias("key_count")
    return spots.select("document_id", "retrieve_dtm", player_id, key_count)


def profile_roster_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys of all roster spots, with their min and max index in sorted key order."""
    parsed, document = _parse_staged_documents(spark, data_dir)
    return profile_key_positions(*flatten(parsed, document[ROSTER_KEY]))


def staged_play_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each play's situation code and coordinates, which arrive as strings or decimals."""
    parsed, document = _parse_staged_documents(spark, data_dir)
    fields = [
        Field("situation_code", "situationCode"),
        Field("x", "details.xCoord"),
        Field("y", "details.yCoord"),
    ]
    return shred(parsed, document[PLAYS_KEY], fields, ["document_id"])


def staged_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct name variants of each staged player, with any French first name."""
    parsed, document = _parse_staged_documents(spark, data_dir)
    fields = [
        Field("player", "playerId", "string"),
        Field("first_name", "firstName.default", "string"),
        Field("french_first_name", "firstName.fr", "string"),
        Field("last_name", "lastName.default", "string"),
    ]
    return shred(parsed, document[ROSTER_KEY], fields).distinct()


def roster_as_of_last_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the roster reproducibly, using the latest retrieval time instead of the run time."""
    documents = Warehouse(spark, data_dir).read("staged_documents")
    return roster_rows(documents, as_of=documents.agg(F.max("retrieve_dtm")).first()[0])


def misdirected_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag responses whose game id differs from the requested one; null if the id is missing."""
    responses = classify_responses(Warehouse(spark, data_dir).read("source_replies"))
    is_misdirected = (col("returned_id") != col("game_id")).alias("is_misdirected")
    return responses.select("game_id", "attempt", "returned_id", is_misdirected)


def _parse_staged_documents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, JsonPath]:
    return parse_json_column(
        Warehouse(spark, data_dir).read("staged_documents"), DOCUMENT_JSON_COLUMN
    )


def _pages(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    pages = parse_valid_pages(Warehouse(spark, data_dir).read(feed.responses))
    return pages.withColumn("elements_json", to_json("elements")).drop("elements")


def _find_rows_to_merge(
    warehouse: Warehouse, feed: Feed, skip_condition: SkipCondition
) -> DataFrame:
    incoming = shred_pages(get_latest_pages(warehouse.read(feed.responses)), feed)
    return find_pending_upserts(
        warehouse.read(feed.name), incoming, feed.key, skip_condition
    )
