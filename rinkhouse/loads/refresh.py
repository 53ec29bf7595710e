"""End-to-end warehouse refresh that runs each load in dependency order."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rinkhouse.functions.times import utc_now
from rinkhouse.loads.backfill import DOCUMENT_URL, Backfill
from rinkhouse.loads.merges import merge_games, merge_seasons, reload_teams
from rinkhouse.loads.plays import (
    rebuild_plays,
    rebuild_roster,
    update_plays,
    update_roster,
)
from rinkhouse.loads.snapshots import (
    GAMES,
    SEASONS,
    TEAMS,
    latest_staged_pages,
    stage_new_retrievals,
)
from rinkhouse.operators.rows import create_placeholder_rows, union_all
from rinkhouse.operators.shred import store_parsed
from rinkhouse.schemas import DOCUMENT_JSON_COLUMN
from rinkhouse.session import run_concurrently
from rinkhouse.sources.transports import Transport
from rinkhouse.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOADED_TABLES = (
    "games",
    "teams",
    "seasons",
    "staged_documents",
    "play_by_play",
    "game_roster",
)


def refresh(
    warehouse: Warehouse,
    transport: Transport,
    url_template: str = DOCUMENT_URL,
    strict: bool = False,
    incremental: bool = False,
    feeds: Warehouse | None = None,
) -> DataFrame:
    """Refresh every table from the feeds and return each table's row counts before and after.

    Initial and recurring loads use the same job: missing tables are created empty. Every step is
    idempotent, so an interrupted run can be restarted without losing data it already fetched.
    Landed responses are read from ``feeds``, which defaults to ``warehouse``.

    Plays and rosters are rebuilt from staging. If ``incremental``, only new documents are shredded
    and existing games are retained even if their documents are no longer in staging.
    """
    spark = warehouse.spark
    rows_before = _snapshot_table_rows(warehouse, "before")

    def load_feeds() -> None:
        logger.info("Staging the feeds")
        stage_new_retrievals(warehouse, feeds or warehouse)
        logger.info("Loading games, teams and seasons")
        read_latest_pages = partial(latest_staged_pages, warehouse)
        run_concurrently(
            spark,
            lambda: merge_games(warehouse, read_latest_pages(GAMES), strict=strict),
            lambda: reload_teams(warehouse, read_latest_pages(TEAMS), strict),
            lambda: merge_seasons(warehouse, read_latest_pages(SEASONS), strict=strict),
        )

    backfill = Backfill(warehouse, transport, url_template)
    if incremental:
        load_feeds()
        backfill.run()
        jobs = [update_plays, update_roster]
    else:
        # Parse the staged documents once and reuse them for the backfill, plays and rosters.
        parse_staging = partial(
            store_parsed, warehouse.read("staged_documents"), DOCUMENT_JSON_COLUMN
        )
        _, staging = run_concurrently(spark, load_feeds, parse_staging)
        backfill.run(staging)
        staging = staging.union(
            store_parsed(
                _read_documents_staged_since(warehouse, staging), DOCUMENT_JSON_COLUMN
            )
        )
        jobs = [
            partial(job, staging=staging) for job in (rebuild_plays, rebuild_roster)
        ]
    logger.info("Shredding plays and rosters")
    as_of = utc_now()
    run_concurrently(spark, *(partial(job, warehouse, as_of, strict) for job in jobs))

    table_names = create_placeholder_rows(spark, "table_name", LOADED_TABLES)
    return (
        union_all([table_names, rows_before, _snapshot_table_rows(warehouse, "after")])
        .groupBy("table_name")
        .agg(count("before").alias("rows_before"), count("after").alias("rows_after"))
    )


def _read_documents_staged_since(
    warehouse: Warehouse, snapshot: DataFrame
) -> DataFrame:
    """Read the documents appended since ``snapshot`` was read, relying on increasing ids."""
    last_id = snapshot.agg(F.max("document_id")).first()[0] or 0
    return warehouse.read("staged_documents").filter(col("document_id") > last_id)


def _snapshot_table_rows(warehouse: Warehouse, flag_column: str) -> DataFrame:
    """Return one flagged row per current row of the loaded tables, unaffected by later writes."""
    tables = {
        name: warehouse.table(name).create_if_absent().read() for name in LOADED_TABLES
    }
    tagged_dfs = (
        df.select(lit(name).alias("table_name")) for name, df in tables.items()
    )
    return union_all(tagged_dfs).withColumn(flag_column, lit(True))
