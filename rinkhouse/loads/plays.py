"""Full rebuilds, incremental updates and deduplication of the play and roster tables."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rinkhouse.functions.conditions import all_not_null, any_not_null
from rinkhouse.functions.times import timestamp_literal, utc_now
from rinkhouse.operators.joins import join_lookup, semi_join_in_key_range
from rinkhouse.operators.revisions import get_latest_revisions
from rinkhouse.operators.shred import Field, parse_json_column, shred
from rinkhouse.schemas import (
    DOCUMENT_FIELDS,
    DOCUMENT_ID,
    DOCUMENT_JSON_COLUMN,
    PLAY_FIELDS,
    PLAY_KEY_COLUMNS,
    PLAYS_KEY,
    ROSTER_FIELDS,
    ROSTER_KEY,
    SCORES,
)
from rinkhouse.sources.folders import materialize
from rinkhouse.sources.ranges import RangePartitionedTable
from rinkhouse.sources.tables import fingerprint_inputs
from rinkhouse.warehouse import Warehouse


def play_rows(
    documents: DataFrame, as_of: datetime | None = None, strict: bool = False
) -> DataFrame:
    """Shred documents into one ``play_by_play`` row per play; ``as_of`` sets ``update_dtm``."""
    return _shred_documents(
        documents, DOCUMENT_FIELDS, PLAYS_KEY, PLAY_FIELDS, as_of, strict
    )


def roster_rows(
    documents: DataFrame, as_of: datetime | None = None, strict: bool = False
) -> DataFrame:
    """Shred documents into one ``game_roster`` row per roster spot; ``as_of`` sets ``update_dtm``."""
    return _shred_documents(
        documents, [DOCUMENT_ID], ROSTER_KEY, ROSTER_FIELDS, as_of, strict
    )


def rebuild_plays(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    strict: bool = False,
    staging: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the play table with the plays from all staged documents and return it.

    Pass ``staging`` to reuse documents already parsed by `store_parsed`.
    """
    documents = warehouse.read("staged_documents") if staging is None else staging
    return warehouse.table("play_by_play").replace(play_rows(documents, as_of, strict))


def rebuild_roster(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    strict: bool = False,
    staging: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the roster table from all staged documents and return it. See `rebuild_plays`."""
    documents = warehouse.read("staged_documents") if staging is None else staging
    return warehouse.table("game_roster").replace(roster_rows(documents, as_of, strict))


def update_roster(
    warehouse: Warehouse, as_of: datetime | None = None, strict: bool = False
) -> DataFrame:
    """Update the roster table incrementally, like `update_plays`; return added or replaced games."""
    shred_fn = partial(roster_rows, as_of=as_of, strict=strict)
    return _update_incrementally(warehouse, "game_roster", ROSTER_KEY, shred_fn)


def update_plays(
    warehouse: Warehouse, as_of: datetime | None = None, strict: bool = False
) -> DataFrame:
    """Update the play table incrementally from documents newer than their game's stored plays.

    Returns a summary of every game in the updated table, with its ``action``: added, replaced or
    kept. New games are appended. Replacing games rewrites only the affected id ranges, in a single
    write, so a game is never partially replaced.
    """
    shred_fn = partial(play_rows, as_of=as_of, strict=strict)
    changes = _update_incrementally(warehouse, "play_by_play", PLAYS_KEY, shred_fn)
    game_stats = (
        warehouse.read("play_by_play")
        .groupBy("game_id")
        .agg(
            count("*").alias("play_rows"),
            count_if(any_not_null(*SCORES)).alias("scored_rows"),
            F.max("create_dtm").alias("last_create_dtm"),
        )
    )
    action = coalesce("action", lit("kept")).alias("action")
    return game_stats.join(changes, "game_id", "left").select(
        "game_id", action, *game_stats.columns[1:]
    )


def compact_plays(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the play table by play key and quarantine rows with a null ``game_id``."""
    return _deduplicate_table(
        warehouse, "play_by_play", PLAY_KEY_COLUMNS, required=["game_id"]
    )


def compact_roster(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the roster table by game and player; quarantine rows where either is null."""
    key_columns = ["game_id", "player_id"]
    return _deduplicate_table(
        warehouse, "game_roster", key_columns, required=key_columns
    )


def _deduplicate_table(
    warehouse: Warehouse, table_name: str, keys: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Keep the latest retrieved row per key; return the table with original counts in ``copies``."""
    df = warehouse.read(table_name)
    is_valid = all_not_null(*required)
    warehouse.quarantine(table_name).append(
        df.filter(~is_valid), fingerprint_inputs(df)
    )
    valid_df = df.filter(is_valid)
    deduplicated = warehouse.table(table_name).replace(
        get_latest_revisions(valid_df, keys, "create_dtm")
    )
    duplicate_counts = valid_df.groupBy(*keys).count().filter(col("count") > 1)
    duplicate_counts = duplicate_counts.select(struct(*keys).alias("repeated"), "count")
    with_counts = deduplicated.join(
        duplicate_counts, struct(*keys) == col("repeated"), "left"
    )
    return with_counts.select(
        *deduplicated.columns, coalesce("count", lit(1)).alias("copies")
    )


def _shred_documents(
    documents: DataFrame,
    root_fields: Sequence[Field],
    array_key: str,
    element_fields: Sequence[Field],
    as_of: datetime | None,
    strict: bool,
) -> DataFrame:
    parsed, document = parse_json_column(documents, DOCUMENT_JSON_COLUMN)
    parent_columns = [
        *(field.read(document, strict) for field in root_fields),
        "retrieve_dtm",
    ]
    audit_columns = {
        "create_dtm": col("retrieve_dtm"),
        "update_dtm": timestamp_literal(as_of or utc_now()),
    }
    shredded = shred(
        parsed, document[array_key], element_fields, parent_columns, strict
    )
    return shredded.withColumns(audit_columns).drop("retrieve_dtm")


def _update_incrementally(
    warehouse: Warehouse,
    table_name: str,
    array_key: str,
    shred_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    table = warehouse.table(table_name).create_if_absent()
    documents = warehouse.read("staged_documents")
    changes = materialize(
        _select_newer_documents(documents, table, array_key), "changed-games"
    )
    actions = {row["action"] for row in changes.select("action").distinct().collect()}
    replaced, added = (
        changes.filter(col("action") == action) for action in ("replaced", "added")
    )

    def shred_games(games: DataFrame) -> DataFrame:
        return shred_fn(semi_join_in_key_range(documents, games, "document_id"))

    def replace_games(existing: DataFrame) -> DataFrame:
        unchanged = join_lookup(
            existing, replaced.select("game_id"), "game_id", "left_anti"
        )
        return unchanged.unionByName(shred_games(replaced))

    if "replaced" in actions:
        table.patch(replaced, replace_games)
    if "added" in actions:
        table.append(shred_games(added))
    return changes


def _select_newer_documents(
    documents: DataFrame, table: RangePartitionedTable, array_key: str
) -> DataFrame:
    """Select each game's latest document with a non-empty array, if newer than all its stored rows.

    Documents with a ``staged_game_id`` are not parsed if that game is already up to date.
    """

    def select_non_empty_documents(df: DataFrame) -> DataFrame:
        parsed, document = parse_json_column(df, DOCUMENT_JSON_COLUMN)
        non_empty = parsed.filter(document[array_key].count() > 0)
        return non_empty.select(
            DOCUMENT_ID.read(document), "retrieve_dtm", "document_id"
        )

    has_id = isnotnull("staged_game_id")
    documents_with_id = documents.filter(has_id)
    staged_ids = documents_with_id.select(
        col("staged_game_id").alias("game_id"), "retrieve_dtm", "document_id"
    )
    parsed_ids = materialize(
        select_non_empty_documents(documents.filter(~has_id)), "document-ids"
    )
    existing = table.read_around(staged_ids.union(parsed_ids))
    watermarks = existing.groupBy("game_id").agg(
        F.max("create_dtm").alias("loaded_dtm")
    )
    watermarks = materialize(watermarks, "loaded-games")

    is_newer = isnull("loaded_dtm") | (col("retrieve_dtm") > col("loaded_dtm"))
    newer_ids = staged_ids.join(watermarks, "game_id", "left").filter(is_newer)
    action = when(isnull("loaded_dtm"), "added").otherwise("replaced")
    return (
        parsed_ids.union(
            select_non_empty_documents(
                semi_join_in_key_range(documents_with_id, newer_ids, "document_id")
            )
        )
        .filter(isnotnull("game_id"))
        .groupBy("game_id")
        .agg(F.max(struct("retrieve_dtm", "document_id")).alias("newest"))
        .select("game_id", "newest.*")
        .join(watermarks, "game_id", "left")
        .filter(is_newer)
        .select("game_id", "document_id", action.alias("action"))
    )
