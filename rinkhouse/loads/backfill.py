"""Fetch and stage the missing documents of finished games."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, timestamp_add, when

from rinkhouse.functions.times import timestamp_literal, utc_now
from rinkhouse.loads.backlog import BATCH_SIZE, assign_batches, find_unstaged_games
from rinkhouse.loads.documents import append_documents
from rinkhouse.operators.rows import union_all
from rinkhouse.operators.shred import parse_json_column
from rinkhouse.schemas import (
    DOCUMENT_ID,
    DOCUMENT_JSON_COLUMN,
    FINISHED_STATE_ID,
    LEAGUE_GAME_TYPES,
    PLAYS_KEY,
)
from rinkhouse.sources.fetch import build_requests, get_batch_size
from rinkhouse.sources.folders import new_scratch_path
from rinkhouse.sources.tables import Table
from rinkhouse.sources.transports import HTTP_OK, Transport
from rinkhouse.warehouse import Warehouse

logger = logging.getLogger(__name__)

DOCUMENT_URL = "https://feed.rink.invalid/games/{game_id}/play-by-play"
MIN_CHEAP_BATCHES = 20
"""Minimum number of batches per job for a transport whose requests are cheap to retry."""

_RESPONSES_SCHEMA = {
    "game_id": "bigint",
    "batch_no": "bigint",
    "attempt": "int",
    "http_status": "bigint",
    "body": "string",
    "outcome": "string",
    "play_count": "bigint",
}


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``returned_id``, ``outcome`` and, for staged responses, ``play_count``.

    A response is only staged if it has status 200 and its game id matches the requested one.
    """
    parsed, document = parse_json_column(responses, "body")
    outcome = (
        when(isnull("http_status"), "no_reply")
        .when(col("http_status") != HTTP_OK, "http_error")
        .when(col("returned_id") == col("game_id"), "staged")
        .otherwise("bad_document")
    )
    play_count = when(col("outcome") == "staged", document[PLAYS_KEY].count())
    return (
        parsed.withColumn("returned_id", DOCUMENT_ID.read(document))
        .withColumn("outcome", outcome)
        .select(
            *responses.columns, "returned_id", "outcome", play_count.alias("play_count")
        )
    )


@dataclass(frozen=True)
class Backfill:
    """Request pending games in batches of ascending ids and stage the accepted documents.

    Each Spark job fetches and appends as many whole batches as the transport's batch size allows.
    An interrupted run loses at most one job's work, because the next run derives the backlog from
    the staged ids alone. Failed games are written to the ``backfill`` quarantine and stay pending.

    A batch's retrieval time is its job's start time plus one microsecond for each earlier batch in
    the job. Timestamps therefore increase with the batch number and never overstate freshness.
    """

    warehouse: Warehouse
    transport: Transport
    url_template: str = DOCUMENT_URL
    batch_size: int = BATCH_SIZE
    game_types: Sequence[int] = LEAGUE_GAME_TYPES
    state: int = FINISHED_STATE_ID

    def run(self, staging: DataFrame | None = None) -> DataFrame:
        """Request each pending game once and return its ``outcome`` and ``play_count``.

        See `find_unstaged_games` for ``staging``.
        """
        return self._report(self._fetch_and_stage(self._plan(staging), attempt=1))

    def run_until_drained(self) -> DataFrame:
        """Retry failed games until an attempt stages nothing; return each game's last response."""
        is_staged = col("outcome") == "staged"
        pending, staged = self._plan(), []
        for attempt in count(1):
            responses = self._fetch_and_stage(
                pending.select("game_id", "batch_no"), attempt
            )
            pending = responses.filter(~is_staged)
            if responses.filter(is_staged).isEmpty():
                return self._report(union_all([*staged, pending]))
            staged.append(responses.filter(is_staged))

    def _plan(self, staging: DataFrame | None = None) -> DataFrame:
        pending = find_unstaged_games(
            self.warehouse, self.game_types, self.state, staging
        )
        return assign_batches(pending, self.batch_size)

    def _portions(self, plan: DataFrame) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(first batch number, chunk)`` pairs, one chunk of whole batches per append."""
        batch_no = col("batch_no")
        start, last_batch = plan.agg(F.min(batch_no), F.max(batch_no)).first()
        planned_requests = (last_batch or 0) * self.batch_size
        min_requests = MIN_CHEAP_BATCHES * self.batch_size
        batches_per_job = max(
            1,
            get_batch_size(self.transport, planned_requests, min_requests)
            // self.batch_size,
        )
        while start:
            end = start + batches_per_job - 1
            logger.info(
                "Fetching batches %d to %d of %d",
                start,
                min(end, last_batch),
                last_batch,
            )
            yield start, plan.filter(batch_no.between(start, end))
            start = (
                end < last_batch
                and plan.filter(batch_no > end).agg(F.min(batch_no)).first()[0]
            )

    def _fetch_and_stage(self, plan: DataFrame, attempt: int) -> DataFrame:
        logger.info("Requesting pending games, attempt %d", attempt)
        spark = self.warehouse.spark
        scratch_path = new_scratch_path(spark, "replies")
        responses_table = Table(
            spark, scratch_path, _RESPONSES_SCHEMA, long_rows=True
        ).create_if_absent()
        for first_batch, chunk in self._portions(plan):
            started_at = timestamp_literal(utc_now())
            retrieved_at = timestamp_add(
                "MICROSECOND", col("batch_no") - first_batch, started_at
            )
            requests = build_requests(chunk, "game_id", self.url_template, attempt)
            responses = responses_table.append(
                classify_responses(self.transport.send(requests))
            )
            accepted = responses.filter(col("outcome") == "staged")
            staging_columns = {
                DOCUMENT_JSON_COLUMN: col("body"),
                "retrieve_dtm": retrieved_at,
            }
            append_documents(self.warehouse, accepted.withColumns(staging_columns))
        return responses_table.read().drop("body")

    def _report(self, last_responses: DataFrame) -> DataFrame:
        failed = last_responses.filter(col("outcome") != "staged").drop("play_count")
        self.warehouse.quarantine("backfill").replace(failed)
        return last_responses
