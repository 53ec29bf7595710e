"""Export curated plays and rosters as nested game documents, the inverse of shredding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from rinkhouse.functions.conditions import any_not_null
from rinkhouse.functions.ordering import nulls_last_key
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.rows import union_all
from rinkhouse.operators.sequences import with_preceding_aggregates
from rinkhouse.operators.shred import Field, as_struct, nest_by_path
from rinkhouse.schemas import (
    DOCUMENT_FIELDS,
    DOCUMENT_JSON_COLUMN,
    PLAY_FIELDS,
    PLAY_ORDER_COLUMNS,
    PLAYS_KEY,
    ROSTER_FIELDS,
    ROSTER_KEY,
)
from rinkhouse.session import run_concurrently
from rinkhouse.sources.folders import materialize
from rinkhouse.warehouse import Warehouse

PLAYS_PER_CHUNK = 1000

_VERSION_KEY = ["game_id", "create_dtm"]
_CHUNK_KEYS = [*_VERSION_KEY, "piece_no"]


def archive_documents(
    warehouse: Warehouse, plays_per_piece: int = PLAYS_PER_CHUNK
) -> DataFrame:
    """Overwrite ``document_archive`` with the result of `build_game_documents` and return it.

    Rows with a null ``game_id`` belong to no document and go to the ``export`` quarantine.
    """
    plays = warehouse.read("play_by_play")
    roster = warehouse.read("game_roster")
    documents = build_game_documents(plays, roster, plays_per_piece)
    is_orphan = isnull("game_id")
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("document_archive").replace(documents),
        lambda: warehouse.quarantine("export/play_by_play").replace(
            plays.filter(is_orphan)
        ),
        lambda: warehouse.quarantine("export/game_roster").replace(
            roster.filter(is_orphan)
        ),
    )[0]


def build_game_documents(
    plays: DataFrame, roster: DataFrame, plays_per_piece: int = PLAYS_PER_CHUNK
) -> DataFrame:
    """Build one JSON document per chunk of each retrieved game version, preserving duplicate rows.

    Plays are split into ordered chunks to bound the document size, even for a hot key such as the
    consoles' default game id. The roster is included in the first chunk.
    """
    if plays_per_piece < 1:
        raise ValueError("A piece must hold at least one play.")
    roster_spots = roster.filter(isnotnull("game_id")).select(
        *_VERSION_KEY,
        lit(1).alias("piece_no"),
        to_json(_build_nested_struct(ROSTER_FIELDS)).alias("spot"),
    )
    chunked_plays = _chunk_plays(plays.filter(isnotnull("game_id")), plays_per_piece)
    play_entry = struct(
        nulls_last_key(*PLAY_ORDER_COLUMNS), _tie_breaker_hash(), "play", "times"
    )
    sorted_entries = sort_array(collect_list(when(isnotnull("play"), play_entry)))
    serialized_plays = flatten(
        transform(
            sorted_entries, lambda entry: array_repeat(entry["play"], entry["times"])
        )
    )
    document_json = format_string(
        f'%s,"{PLAYS_KEY}":[%s],"{ROSTER_KEY}":[%s]}}',
        regexp_replace(to_json(_build_nested_struct(DOCUMENT_FIELDS)), r"\}\z", ""),
        concat_ws(",", "plays"),
        concat_ws(",", "spots"),
    )
    # Repartition before aggregating, since a map-side collect_list would not reduce the shuffle.
    return (
        union_all([chunked_plays, roster_spots])
        .repartition(*_CHUNK_KEYS)
        .groupBy(_CHUNK_KEYS)
        .agg(
            F.max("ending").alias("ending"),
            serialized_plays.alias("plays"),
            sort_array(collect_list("spot")).alias("spots"),
        )
        .select("*", "ending.*")
        .select(
            "game_id",
            col("create_dtm").alias("retrieve_dtm"),
            "piece_no",
            array_size("plays").cast("bigint").alias("play_count"),
            array_size("spots").cast("bigint").alias("roster_count"),
            document_json.alias(DOCUMENT_JSON_COLUMN),
        )
    )


def _chunk_plays(plays: DataFrame, chunk_size: int) -> DataFrame:
    """Apply `_serialize_plays` and add each play's ``piece_no`` and its count there, ``times``.

    Only versions that exceed one chunk need their plays numbered.
    """
    oversized_versions = (
        plays.groupBy(_VERSION_KEY).count().filter(col("count") > chunk_size)
    )
    oversized_versions = materialize(
        oversized_versions.select(_VERSION_KEY), "long-versions"
    )
    regular_plays, oversized_plays = (
        _serialize_plays(join_lookup(plays, oversized_versions, _VERSION_KEY, how))
        for how in ("left_anti", "left_semi")
    )
    single_chunk_plays = regular_plays.withColumns(
        {"piece_no": lit(1).cast("bigint"), "times": lit(1)}
    )
    return single_chunk_plays.unionByName(_cut(oversized_plays, chunk_size))


def _serialize_plays(plays: DataFrame) -> DataFrame:
    """Select each play's version key, sort columns, ``ending`` struct and ``play`` JSON."""
    ending = struct(*(field.column for field in DOCUMENT_FIELDS[1:])).alias("ending")
    play_json = to_json(_build_nested_struct(PLAY_FIELDS)).alias("play")
    return plays.select(*_VERSION_KEY, *PLAY_ORDER_COLUMNS, ending, play_json)


def _tie_breaker_hash() -> Column:
    return md5(concat(to_json("ending"), "play"))


def _cut(plays: DataFrame, chunk_size: int) -> DataFrame:
    """Split plays into chunks, adding ``piece_no`` and ``times``.

    Duplicate rows are collapsed into one row with a count, which may span several chunks.
    """
    deduplicated = plays.groupBy(plays.columns).agg(count("*").alias("copies"))
    deduplicated = deduplicated.withColumn("tie_break", _tie_breaker_hash())
    with_offsets = with_preceding_aggregates(
        deduplicated, _VERSION_KEY, [*PLAY_ORDER_COLUMNS, "tie_break"], sums=["copies"]
    )
    start = col("preceding_copies")
    end = start + col("copies")
    chunk_end = col("piece_no") * chunk_size
    first_chunk = expr(f"preceding_copies div {chunk_size:d} + 1")
    last_chunk = expr(f"(preceding_copies + copies - 1) div {chunk_size:d} + 1")
    repeat_count = (
        least(end, chunk_end) - greatest(start, chunk_end - chunk_size)
    ).cast("int")
    exploded = with_offsets.withColumn(
        "piece_no", explode(sequence(first_chunk, last_chunk))
    )
    return exploded.select(*plays.columns, "piece_no", repeat_count.alias("times"))


def _build_nested_struct(fields: Sequence[Field]) -> Column:
    """Build a struct with each field's column at its path; an all-null member becomes null."""
    nested = nest_by_path(
        {field.path: col(field.column) for field in fields}, as_struct
    )
    members = {}
    for key in dict.fromkeys(field.keys[0] for field in fields):
        columns = [field.column for field in fields if field.keys[0] == key]
        members[key] = when(any_not_null(*columns), nested[key])
    return as_struct(members)
