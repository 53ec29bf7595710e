"""Profiling and validation of staged documents before they are shredded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_keys,
    min_by,
    posexplode,
    schema_of_variant,
    sort_array,
    struct,
    try_element_at,
    when,
)

from rinkhouse.functions.json import KEYS_ONLY_TYPE, JsonPath, json_type
from rinkhouse.loads.documents import get_staged_game_ids
from rinkhouse.operators.membership import with_not_in
from rinkhouse.operators.profile import (
    count_values,
    profile_key_positions,
    format_json_path,
)
from rinkhouse.operators.rows import create_placeholder_rows, union_all
from rinkhouse.operators.shred import Field, flatten, parse_json_column, shred
from rinkhouse.schemas import (
    DOCUMENT_FIELDS,
    DOCUMENT_ID,
    DOCUMENT_JSON_COLUMN,
    PLAY_FIELDS,
    PLAYS_KEY,
    ROSTER_FIELDS,
    ROSTER_KEY,
)
from rinkhouse.session import run_concurrently
from rinkhouse.sources.folders import materialize
from rinkhouse.warehouse import Warehouse

_MAPPED_KEYS = {
    "document": {field.keys[0] for field in DOCUMENT_FIELDS} | {PLAYS_KEY, ROSTER_KEY},
    "play": {field.keys[0] for field in PLAY_FIELDS},
    "details": {field.keys[1] for field in PLAY_FIELDS if field.keys[0] == "details"},
    "roster": {field.keys[0] for field in ROSTER_FIELDS},
}


def profile_keys_at_path(
    documents: DataFrame, path_segments: Sequence[str | int] = ()
) -> DataFrame:
    """Run `profile_key_positions` on the object at ``path_segments`` in each document."""
    parsed, document = parse_json_column(documents, DOCUMENT_JSON_COLUMN)
    return profile_key_positions(parsed, document.at(path_segments))


def profile_detail_keys_by_play_type(documents: DataFrame) -> DataFrame:
    """Return the play count, JSON null count and index range per play type and detail key."""
    parsed, document = parse_json_column(documents, DOCUMENT_JSON_COLUMN)
    fields = [
        Field("play_type", "typeDescKey", "string"),
        Field("details", "details", "map<string,string>"),
    ]
    keys = posexplode(sort_array(map_keys("details"))).alias("index", "key")
    return (
        shred(parsed, document[PLAYS_KEY], fields)
        .select("play_type", "details", keys)
        .groupBy("play_type", "key")
        .agg(
            count("*").alias("plays"),
            count_if(try_element_at("details", "key").isNull()).alias("null_values"),
            F.min("index").alias("min_index"),
            F.max("index").alias("max_index"),
        )
    )


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Count occurrences and distinct documents for each path and JSON type, at any depth."""
    parsed, document = parse_json_column(documents, DOCUMENT_JSON_COLUMN)
    return (
        count_values(parsed, document, per="document_id")
        .groupBy(
            format_json_path("steps").alias("path"),
            json_type(col("kind")).alias("json_type"),
        )
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count_distinct("document_id").alias("document_count"),
        )
    )


def find_unmapped_keys(documents: DataFrame) -> DataFrame:
    """Return keys not mapped to a curated column, by scope, with first and last seen times."""
    parsed, document = parse_json_column(documents, DOCUMENT_JSON_COLUMN)
    plays = document[PLAYS_KEY]
    objects_by_scope = {
        "document": array(document.read(KEYS_ONLY_TYPE)),
        "play": plays.read(f"array<{KEYS_ONLY_TYPE}>"),
        "details": plays.read(f"array<struct<details:{KEYS_ONLY_TYPE}>>")["details"],
        "roster": document[ROSTER_KEY].read(f"array<{KEYS_ONLY_TYPE}>"),
    }
    scopes = (
        struct(lit(scope).alias("scope"), objects.alias("objects"))
        for scope, objects in objects_by_scope.items()
    )
    is_mapped = lit(False)
    for scope, keys in _MAPPED_KEYS.items():
        is_mapped |= (col("scope") == scope) & col("key").isin(sorted(keys))
    lineage_columns = ("document_id", "retrieve_dtm")
    return (
        parsed.select(*lineage_columns, inline(array(*scopes)))
        .select(*lineage_columns, "scope", explode("objects").alias("object"))
        .select(*lineage_columns, "scope", explode(map_keys("object")).alias("key"))
        .filter(~is_mapped)
        .groupBy("scope", "key")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("document_id").alias("document_count"),
            F.min("retrieve_dtm").alias("first_seen_dtm"),
            F.max("retrieve_dtm").alias("last_seen_dtm"),
        )
    )


def count_cast_failures(documents: DataFrame) -> DataFrame:
    """Count missing, castable, quoted and uncastable raw values for each bigint play column."""
    fields = [
        Field(f.column, f.path, "variant")
        for f in PLAY_FIELDS
        if f.data_type == "bigint"
    ]
    column_names = [field.column for field in fields]
    parsed, document = parse_json_column(documents, DOCUMENT_JSON_COLUMN)
    value = JsonPath("value")
    status = (
        when(isnull("value") | is_variant_null("value"), "missing")
        .when(value.cast("bigint").isNull(), "failed")
        .when(schema_of_variant("value") == "STRING", "quoted")
        .otherwise("plain")
    )
    status_counts = (
        shred(parsed, document[PLAYS_KEY], fields, ["document_id"])
        .select("document_id", posexplode(array(*column_names)).alias("index", "value"))
        .groupBy("index", status.alias("status"))
        .agg(
            count("*").alias("values"), F.min("document_id").alias("first_document_id")
        )
        .withColumn("column_name", get(lit(column_names), "index"))
    )

    def sum_counts(*statuses: str) -> Column:
        return F.sum(when(col("status").isin(*statuses), col("values")).otherwise(0))

    first_failure = F.min(when(col("status") == "failed", col("first_document_id")))
    return (
        union_all(
            [
                status_counts,
                create_placeholder_rows(
                    documents.sparkSession, "column_name", column_names
                ),
            ]
        )
        .groupBy("column_name")
        .agg(
            sum_counts("missing").alias("missing_count"),
            sum_counts("plain", "quoted").alias("cast_count"),
            sum_counts("quoted").alias("quoted_count"),
            sum_counts("failed").alias("failed_count"),
            first_failure.alias("first_failed_document_id"),
        )
    )


def check_not_in_staging(batches: DataFrame, documents: DataFrame) -> DataFrame:
    """Evaluate ``NOT IN`` for each fetched id against the staged ids, with and without nulls."""
    elements, element = flatten(
        *parse_json_column(batches, DOCUMENT_JSON_COLUMN), keep=["batch_id"]
    )
    ids = elements.select("batch_id", "element_index", DOCUMENT_ID.read(element))
    fetched_ids, staged_ids = run_concurrently(
        batches.sparkSession,
        lambda: materialize(ids, "fetched-ids"),
        lambda: materialize(get_staged_game_ids(documents).distinct(), "staged-ids"),
    )
    flagged = with_not_in(fetched_ids, "game_id", staged_ids, "absent_from_all")
    return with_not_in(
        flagged, "game_id", staged_ids.filter(isnotnull("game_id")), "absent_from_known"
    )


def document_verdicts(documents: DataFrame, games: DataFrame) -> DataFrame:
    """Return each document's id, array sizes and first failed check (``ok`` if all pass)."""
    parsed, document = parse_json_column(documents, DOCUMENT_JSON_COLUMN)
    summaries = parsed.select(
        "document_id",
        "retrieve_dtm",
        DOCUMENT_ID.read(document),
        document.is_readable().alias("is_readable"),
        document[PLAYS_KEY].count().alias("play_count"),
        document[ROSTER_KEY].count().alias("roster_count"),
    )
    summaries = materialize(summaries, "document-summaries")
    # Join back on the unique document id so a frequently staged game does not become a hot key.
    earliest_documents = (
        summaries.groupBy("game_id")
        .agg(
            min_by("document_id", struct("retrieve_dtm", "document_id")).alias(
                "document_id"
            )
        )
        .join(games.select("game_id", lit(True).alias("is_known")), "game_id", "left")
        .select("document_id", "is_known", lit(True).alias("is_original"))
    )
    verdict = (
        when(~col("is_readable"), "unreadable")
        .when(isnull("game_id"), "no_id")
        .when(isnull("is_original"), "repeated")
        .when(isnull("is_known"), "unknown_game")
        .when(col("play_count") == 0, "no_plays")
        .when(col("roster_count") == 0, "no_roster")
        .otherwise("ok")
    )
    return summaries.join(earliest_documents, "document_id", "left").select(
        "document_id", "game_id", verdict.alias("verdict"), "play_count", "roster_count"
    )


def validate_staging(warehouse: Warehouse) -> DataFrame:
    """Write and return the `document_verdicts`, copying invalid documents to quarantine."""
    verdicts = document_verdicts(
        warehouse.read("staged_documents"), warehouse.read("games")
    )
    verdicts = warehouse.table("document_verdicts").replace(verdicts)
    invalid = verdicts.filter(col("verdict") != "ok").select(
        "document_id", "game_id", "verdict"
    )
    raw_documents = warehouse.table("staged_documents").read().drop("staged_game_id")
    warehouse.quarantine("staged_documents").replace(
        raw_documents.join(invalid, "document_id")
    )
    return verdicts
