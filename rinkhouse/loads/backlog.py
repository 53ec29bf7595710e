"""Find and batch the finished games that have no play-by-play document yet.

Progress is derived from the stored ids, so there is no separate checkpoint to lose.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    expr,
    posexplode,
    sort_array,
)

from rinkhouse.loads.documents import get_staged_game_ids
from rinkhouse.operators.rows import numbered, union_all
from rinkhouse.schemas import FINISHED_STATE_ID, LEAGUE_GAME_TYPES, is_finished
from rinkhouse.warehouse import Warehouse

BATCH_SIZE = 100


def pending_games(
    games: DataFrame,
    *layers: DataFrame,
    game_types: Sequence[int] = LEAGUE_GAME_TYPES,
    state: int = FINISHED_STATE_ID,
) -> DataFrame:
    """Return the ids of finished games that are not in any of the ``layers``.

    Uses an anti join, so unlike with ``NOT IN``, a null id in a layer does not filter out games.
    """
    loaded_ids = union_all(layer.select("game_id") for layer in layers).distinct()
    finished_ids = games.filter(is_finished(game_types, state)).select("game_id")
    return finished_ids.join(loaded_ids, "game_id", "left_anti")


def find_unstaged_games(
    warehouse: Warehouse,
    game_types: Sequence[int] = LEAGUE_GAME_TYPES,
    state: int = FINISHED_STATE_ID,
    staging: DataFrame | None = None,
) -> DataFrame:
    """Return the ids of finished games that have no staged document.

    Curated plays are ignored because a rebuild reads only from staging. Callers that already have
    the staged documents from `store_parsed` can pass them as ``staging``.
    """
    if staging is None:
        staging = warehouse.read("staged_documents", missing_ok=True)
    staged_ids = get_staged_game_ids(staging)
    return pending_games(
        warehouse.read("games"), staged_ids, game_types=game_types, state=state
    )


def assign_batches(pending: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add a one-based ``batch_no`` that splits the sorted game ids into consecutive batches."""
    if batch_size < 1:
        raise ValueError("A batch must hold at least one game.")
    batch_no = expr(f"place div {batch_size:d} + 1")
    return numbered(pending, "game_id", "place").select(
        "game_id", batch_no.alias("batch_no")
    )


def get_first_batch(pending: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return the lowest ids with their zero-based ``batch_index``, avoiding a full sort."""
    lowest_ids = pending.orderBy("game_id").limit(batch_size)
    batch = lowest_ids.agg(sort_array(collect_list("game_id")).alias("ids"))
    indexed = batch.select(posexplode("ids").alias("batch_index", "game_id"))
    return indexed.select("game_id", "batch_index")


def build_batch_id_lists(pending: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return one row per batch, with its game ids as a comma-separated string."""
    ids = sort_array(collect_list("game_id")).cast("array<string>")
    return (
        assign_batches(pending, batch_size)
        .groupBy("batch_no")
        .agg(
            count("*").alias("game_count"),
            F.min("game_id").alias("first_game_id"),
            F.max("game_id").alias("last_game_id"),
            array_join(ids, ",").alias("game_ids"),
        )
    )
