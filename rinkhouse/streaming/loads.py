"""Streaming loads: merge games, stage documents and flatten them into plays and rosters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lag, lit
from pyspark.sql.streaming import StreamingQuery

from rinkhouse.functions.conditions import flag
from rinkhouse.functions.times import timestamp_literal, utc_now
from rinkhouse.loads.documents import (
    explode_batches,
    stage_elements,
    get_staged_game_ids,
)
from rinkhouse.loads.merges import PRESERVED_COLUMNS, same_state
from rinkhouse.loads.plays import play_rows, roster_rows
from rinkhouse.loads.snapshots import (
    GAMES,
    parse_responses,
    quarantine_responses,
    sightings,
    shred_pages,
)
from rinkhouse.operators.joins import semi_join_in_key_range
from rinkhouse.operators.upsert import upsert_sequentially
from rinkhouse.schemas import TABLE_SCHEMAS
from rinkhouse.session import run_concurrently
from rinkhouse.sources.folders import materialize
from rinkhouse.sources.tables import repartition_if_small
from rinkhouse.streaming.runner import MicroBatch, StreamSource, start
from rinkhouse.warehouse import Warehouse


def merge_games(
    warehouse: Warehouse, responses: StreamSource, every: str | None = None
) -> StreamingQuery:
    """Upsert snapshots into the games table, as if they had arrived in retrieval order.

    A late page can predate or conflict with pages that are already merged. Parsed records are
    therefore logged, and a game with late data is replayed from its state at the stream's first
    start. All other games are merged directly into the current table. A micro-batch reads and
    rewrites only the ID ranges of its own games.
    """
    games = warehouse.table("games").create_if_absent()
    baseline = warehouse.table("games_before_stream").replace(
        games.read(), label="first_start"
    )
    change_log = warehouse.table(
        "streamed_games", TABLE_SCHEMAS["games"] | {"micro_batch": "bigint"}
    )

    def merge_pages(pages: DataFrame, batch: MicroBatch) -> None:
        parsed_games = shred_pages(pages, GAMES).filter(isnotnull("game_id"))
        incoming = change_log.append(
            parsed_games.withColumn("micro_batch", lit(batch.number)), batch.label
        )
        min_update_dtm = incoming.agg(F.min("update_dtm")).first()[0]
        if min_update_dtm is None:
            return
        history = change_log.read_around(incoming).filter(
            col("micro_batch") < batch.number
        )
        recent_history = history.filter(
            col("update_dtm") >= timestamp_literal(min_update_dtm)
        )
        late_ids = (
            semi_join_in_key_range(recent_history, incoming, "game_id")
            .select("game_id")
            .distinct()
        )

        def merge_into(target: DataFrame) -> DataFrame:
            updates = incoming
            if not late_ids.isEmpty():
                baseline_rows = semi_join_in_key_range(baseline, late_ids, "game_id")
                target = target.join(late_ids, "game_id", "left_anti").union(
                    baseline_rows
                )
                updates = incoming.union(
                    semi_join_in_key_range(history, late_ids, "game_id")
                )
            changes = _filter_state_changes(
                sightings(updates.drop("micro_batch"), GAMES)
            )
            return upsert_sequentially(
                target, changes, "game_id", "update_dtm", same_state, PRESERVED_COLUMNS
            )

        games.patch(incoming, merge_into, batch.label)
        change_log.absorb_appends()

    def process_batch(batch: MicroBatch) -> None:
        parsed = parse_responses(repartition_if_small(batch.rows)).withColumn(
            "feed", lit(GAMES.name)
        )
        run_concurrently(
            warehouse.spark,
            lambda: merge_pages(parsed.filter(isnotnull("element_count")), batch),
            lambda: quarantine_responses(
                warehouse, parsed.filter(isnull("element_count"))
            ),
        )

    return start(warehouse, "merge_games", responses, process_batch, every)


def stage_documents(
    warehouse: Warehouse, batches: StreamSource, every: str | None = None
) -> StreamingQuery:
    """Stage the first document received for each game and record it in ``document_origins``.

    The staging table is the only deduplication state, so duplicates may arrive arbitrarily late.
    """
    staging = warehouse.table("staged_documents").create_if_absent()
    warehouse.table("document_origins").create_if_absent()
    documents_without_id = warehouse.read("staged_documents").filter(
        isnull("staged_game_id")
    )
    parsed_ids = materialize(get_staged_game_ids(documents_without_id), "staged-ids")

    def process_batch(batch: MicroBatch) -> None:
        elements = materialize(
            explode_batches(repartition_if_small(batch.rows)), "batch-elements"
        )
        staged_ids = parsed_ids.union(staging.read().select("staged_game_id"))
        already_staged = semi_join_in_key_range(staged_ids, elements, "game_id")
        stage_elements(warehouse, elements, already_staged, batch.label)

    return start(warehouse, "stage_documents", batches, process_batch, every)


def shred_documents(
    warehouse: Warehouse, documents: StreamSource, every: str | None = None
) -> StreamingQuery:
    """Append every document's plays and roster spots to their tables, exactly once."""
    plays = warehouse.table("play_by_play").create_if_absent()
    roster = warehouse.table("game_roster").create_if_absent()

    def process_batch(batch: MicroBatch) -> None:
        batch_df = repartition_if_small(batch.rows)
        as_of = utc_now()
        run_concurrently(
            warehouse.spark,
            lambda: plays.append(play_rows(batch_df, as_of), batch.label),
            lambda: roster.append(roster_rows(batch_df, as_of), batch.label),
        )

    return start(warehouse, "shred_documents", documents, process_batch, every)


def _filter_state_changes(updates: DataFrame) -> DataFrame:
    """Drop updates that repeat the game's previous state, since the merge would ignore them."""
    previous_state = lag("game_state_id").over(
        Window.partitionBy("game_id").orderBy("update_dtm")
    )
    flagged = updates.withColumn(
        "repeats", flag(previous_state == col("game_state_id"))
    )
    return flagged.filter(col("repeats") == 0).drop("repeats")
