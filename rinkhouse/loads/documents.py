"""Query and append to the staging table of game documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
    when,
)

from rinkhouse.functions.json import EMPTY_STRUCT_TYPE, JsonPath
from rinkhouse.operators.rows import first_per_key, select_evaluated_once
from rinkhouse.operators.shred import parse_json_column
from rinkhouse.schemas import DOCUMENT_ID, DOCUMENT_JSON_COLUMN, PLAYS_KEY
from rinkhouse.session import run_concurrently
from rinkhouse.sources.folders import materialize
from rinkhouse.sources.tables import fingerprint_inputs
from rinkhouse.warehouse import Warehouse


def get_staged_game_ids(documents: DataFrame) -> DataFrame:
    """Return each staged document's ``game_id``, or null if it is malformed or has no id.

    Documents staged by these loads already have a ``staged_game_id``, so their JSON is not parsed.
    """
    if "staged_game_id" not in documents.columns:
        parsed, document = parse_json_column(documents, DOCUMENT_JSON_COLUMN)
        return parsed.select(DOCUMENT_ID.read(document))
    stored_id = col("staged_game_id")
    known_ids = documents.filter(stored_id.isNotNull()).select(
        stored_id.alias("game_id")
    )
    return known_ids.union(
        get_staged_game_ids(documents.filter(stored_id.isNull()).drop("staged_game_id"))
    )


def append_documents(
    warehouse: Warehouse, documents: DataFrame, label: str | None = None
) -> None:
    """Stage rows of ``game_id``, JSON and ``retrieve_dtm`` with ids above the current maximum."""
    table = warehouse.table("staged_documents").create_if_absent()
    max_id = table.read().agg(coalesce(F.max("document_id"), lit(0))).scalar()
    id_columns = {
        "document_id": max_id + 1 + monotonically_increasing_id(),
        "staged_game_id": col("game_id"),
    }
    table.append(documents.withColumns(id_columns), label)


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode each batch into one row per element, with its game id, JSON text and play count.

    A batch that is not a JSON array yields one row with its full text and a null ``element_index``.
    """
    parsed, batch = parse_json_column(batches, DOCUMENT_JSON_COLUMN)
    summaries = batch.read(
        f"array<struct<id:variant,{PLAYS_KEY}:array<{EMPTY_STRUCT_TYPE}>>>"
    )
    # Splitting the raw JSON preserves key order and is far cheaper than serializing a variant.
    json_texts = coalesce(
        from_json(DOCUMENT_JSON_COLUMN, "array<string>"), batch.read("array<string>")
    )
    elements = arrays_zip(summaries.alias("summary"), json_texts.alias("text"))
    lineage_cols = ("batch_id", "retrieve_dtm")
    is_malformed = isnull("elements")
    play_count = coalesce(array_size(f"element.summary.{PLAYS_KEY}"), lit(0))
    return (
        select_evaluated_once(
            parsed, *lineage_cols, DOCUMENT_JSON_COLUMN, elements.alias("elements")
        )
        .filter(is_malformed | (array_size("elements") > 0))
        .select(
            *lineage_cols,
            when(is_malformed, col(DOCUMENT_JSON_COLUMN)).alias("unusable_text"),
            posexplode_outer("elements").alias("element_index", "element"),
        )
        .select(
            JsonPath("element.summary.id").cast("bigint").alias("game_id"),
            "batch_id",
            "element_index",
            "retrieve_dtm",
            play_count.cast("bigint").alias("play_count"),
            coalesce("unusable_text", "element.text").alias(DOCUMENT_JSON_COLUMN),
        )
    )


def stage_elements(
    warehouse: Warehouse, elements: DataFrame, staged_ids: DataFrame, label: str
) -> DataFrame:
    """Stage the earliest document for each game not in ``staged_ids`` and return its lineage.

    ``elements`` is the materialized result of `explode_batches`. Malformed batches and elements
    without an id are quarantined. Deduplication runs without the JSON column. ``label`` is the
    idempotency key for the writes.
    """
    candidates = elements.filter(isnotnull("game_id")).drop(DOCUMENT_JSON_COLUMN)
    arrival_order = struct("retrieve_dtm", "batch_id", "element_index")
    earliest = first_per_key(candidates, ["game_id"], arrival_order)
    new_games = materialize(
        earliest.join(staged_ids.distinct(), "game_id", "left_anti"), "new-games"
    )

    documents = elements.join(new_games, ["batch_id", "element_index"], "left_semi")
    reason = when(isnull("element_index"), "no_array").otherwise("no_id")
    rejected = elements.filter(isnull("game_id")).select(
        "batch_id",
        "element_index",
        "retrieve_dtm",
        DOCUMENT_JSON_COLUMN,
        reason.alias("reason"),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine("fetched_batches").append(rejected, label),
        lambda: warehouse.table("document_origins").append(new_games, label),
    )
    append_documents(warehouse, documents, label)
    return new_games


def drain_batch_buffer(warehouse: Warehouse) -> DataFrame:
    """Stage new documents from ``fetched_batches``, truncating it only after staging succeeds."""
    batches = warehouse.read("fetched_batches")
    elements = materialize(explode_batches(batches), "batch-elements")
    staged_ids = get_staged_game_ids(
        warehouse.read("staged_documents", missing_ok=True)
    )
    new_games = stage_elements(
        warehouse, elements, staged_ids, fingerprint_inputs(batches)
    )
    warehouse.table("fetched_batches").truncate()
    return new_games
