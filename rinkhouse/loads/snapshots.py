"""Ingestion of the three list feeds, from landed responses to staged pages and typed rows.

A response is *valid* if its body is an object whose ``data`` is an array; that array is a *page*.
A *snapshot* is all pages of one feed that share a retrieval time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from rinkhouse.functions.conditions import all_not_null
from rinkhouse.functions.json import JsonPath
from rinkhouse.functions.times import timestamp_literal, utc_now
from rinkhouse.operators.joins import semi_join_in_key_range
from rinkhouse.operators.rows import union_all
from rinkhouse.operators.shred import Field, parse_json_column, shred
from rinkhouse.operators.upsert import deduplicate_consistent_keys
from rinkhouse.schemas import GAME_FIELDS, SEASON_FIELDS, TABLE_SCHEMAS, TEAM_FIELDS
from rinkhouse.session import run_concurrently
from rinkhouse.sources.folders import materialize
from rinkhouse.sources.landing import read_landing_files
from rinkhouse.sources.tables import conform_to_schema, create_local_df
from rinkhouse.sources.transports import Transport
from rinkhouse.warehouse import Warehouse

RECENT_RETRIEVALS = 2

_PROCESSED_RESPONSES_SCHEMA = {"feed": "string", "response_id": "bigint"}


@dataclass(frozen=True)
class Feed:
    """List feed configuration. ``name`` also names the curated table, keyed by the first field."""

    name: str
    responses: str
    staging: str
    fields: tuple[Field, ...]
    keeps_old_snapshots: bool = True

    @property
    def key(self) -> str:
        return self.fields[0].column


GAMES = Feed(
    "games", "game_feed", "staged_games", GAME_FIELDS, keeps_old_snapshots=False
)
TEAMS = Feed("teams", "team_feed", "staged_teams", TEAM_FIELDS)
SEASONS = Feed("seasons", "season_feed", "staged_seasons", SEASON_FIELDS)
FEEDS = (GAMES, TEAMS, SEASONS)


def fetch_feed(
    warehouse: Warehouse, feed: Feed, page_urls: Sequence[str], transport: Transport
) -> DataFrame:
    """Fetch the feed's pages and append all responses, valid or not, with one retrieval time."""
    table = warehouse.table(feed.responses).create_if_absent()
    last_id = table.read().agg(F.max("response_id")).first()[0] or 0
    requests = [
        (response_id, url, 1) for response_id, url in enumerate(page_urls, last_id + 1)
    ]
    request_schema = {"response_id": "bigint", "url": "string", "attempt": "int"}
    responses = transport.send(
        create_local_df(warehouse.spark, requests, request_schema)
    )
    return table.append(
        responses.withColumn("retrieve_dtm", timestamp_literal(utc_now()))
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's page as ``elements`` and its ``element_count``, both null if invalid."""
    parsed, body = parse_json_column(responses, "body")
    with_count = parsed.withColumn("element_count", body["data"].length())
    elements = when(isnotnull("element_count"), body["data"].read("variant"))
    return with_count.select(
        *responses.columns, "element_count", elements.alias("elements")
    )


def parse_valid_pages(responses: DataFrame) -> DataFrame:
    return parse_responses(responses).filter(isnotnull("element_count")).drop("body")


def get_latest_pages(responses: DataFrame) -> DataFrame:
    """Return the pages of the latest snapshot, or no rows if no response is valid.

    Older retrievals are parsed only if all recent ones failed. The final filter uses a literal
    timestamp so that predicate pushdown can skip them.
    """
    retrieve_dtm = col("retrieve_dtm")
    retrieval_times = (
        responses.select(retrieve_dtm).distinct().orderBy(retrieve_dtm.desc())
    )
    cutoff = timestamp_literal(
        retrieval_times.limit(RECENT_RETRIEVALS).agg(F.min(retrieve_dtm)).first()[0]
    )
    for time_filter in (retrieve_dtm >= cutoff, retrieve_dtm < cutoff):
        if (
            latest_dtm := parse_valid_pages(responses.filter(time_filter))
            .agg(F.max(retrieve_dtm))
            .first()[0]
        ):
            break
    return parse_valid_pages(
        responses.filter(retrieve_dtm == timestamp_literal(latest_dtm))
    )


def shred_pages(pages: DataFrame, feed: Feed, strict: bool = False) -> DataFrame:
    """Shred pages into one curated table row per element, timestamped with its retrieval time."""
    audit_columns = [
        col("retrieve_dtm").alias(name) for name in ("create_dtm", "update_dtm")
    ]
    return conform_to_schema(
        shred(pages, JsonPath("elements"), feed.fields, audit_columns, strict),
        TABLE_SCHEMAS[feed.name],
    )


def sightings(df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate typed rows by id and snapshot, dropping null ids and conflicting duplicates."""
    return deduplicate_consistent_keys(df, [feed.key, "update_dtm"])


def stage_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Stage responses for any ``feed``, quarantine invalid ones and report each ``outcome``.

    Games staging retains only the latest snapshot, so older pages are reported as *replaced*.
    Staging a response is idempotent.
    """
    is_rejected = isnull("element_count")
    parsed = parse_responses(responses).withColumn(
        "body", when(is_rejected, col("body"))
    )
    parsed = materialize(parsed, "responses")
    *staged_ids, _ = run_concurrently(
        warehouse.spark,
        *(
            partial(_stage_pages, warehouse, feed, parsed.filter(~is_rejected))
            for feed in FEEDS
        ),
        partial(quarantine_responses, warehouse, parsed.filter(is_rejected)),
    )
    staged = union_all(staged_ids).withColumn("is_staged", lit(True))
    outcome = (
        when(is_rejected, "rejected")
        .when(col("is_staged"), "staged")
        .otherwise("replaced")
    )
    return parsed.join(staged, ["feed", "response_id"], "left").select(
        "feed", "response_id", "retrieve_dtm", outcome.alias("outcome"), "element_count"
    )


def stage_landed_files(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Run `stage_responses` on a landing directory and report one row per ``.json`` file.

    Empty files are rejected like any other invalid body. Files whose path lacks a known feed, time
    or id are also rejected: they go to the ``landed_files`` quarantine and are reported with their
    ``misnamed_path``.
    """
    files = read_landing_files(warehouse.spark, landing_dir)
    is_known_feed = col("feed").isin([feed.name for feed in FEEDS])
    has_valid_path = all_not_null("feed", "response_id", "retrieve_dtm") & is_known_feed
    misnamed = materialize(files.filter(~has_valid_path), "misnamed-files")
    quarantine_table = warehouse.quarantine(
        "landed_files", {"path": "string", "body": "string"}
    )
    quarantine_table.append(
        misnamed.join(quarantine_table.read(missing_ok=True), "path", "left_anti")
    )
    rejected = misnamed.drop("body").withColumnRenamed("path", "misnamed_path")
    staging_report = stage_responses(
        warehouse, files.filter(has_valid_path).drop("path")
    )
    return union_all([staging_report, rejected.withColumn("outcome", lit("rejected"))])


def stage_new_retrievals(
    warehouse: Warehouse, source_warehouse: Warehouse
) -> DataFrame:
    """Run `stage_responses` on all unprocessed responses in ``source_warehouse``, however old.

    Processed ids are recorded last, so a restarted run reprocesses them. This is safe because
    staging is idempotent.
    """
    processed_table = warehouse.table(
        "handled_responses", _PROCESSED_RESPONSES_SCHEMA
    ).create_if_absent()

    def read_unprocessed(feed: Feed) -> DataFrame:
        responses = source_warehouse.read(feed.responses).withColumn(
            "feed", lit(feed.name)
        )
        if not processed_table.current_paths():
            return responses
        new_ids = responses.select(*_PROCESSED_RESPONSES_SCHEMA).join(
            processed_table.read(), list(_PROCESSED_RESPONSES_SCHEMA), "left_anti"
        )
        return semi_join_in_key_range(
            responses, materialize(new_ids, "new-responses"), "response_id"
        )

    report = stage_responses(warehouse, union_all(map(read_unprocessed, FEEDS)))
    processed_table.append(report)
    return report


def latest_staged_pages(warehouse: Warehouse, feed: Feed) -> DataFrame:
    pages = warehouse.read(feed.staging)
    return pages.filter(
        col("retrieve_dtm") == pages.agg(F.max("retrieve_dtm")).scalar()
    )


def quarantine_responses(warehouse: Warehouse, rejected: DataFrame) -> None:
    """Append rejected responses to the quarantine table, skipping those already in it."""
    table = warehouse.quarantine(
        "responses", {"feed": "string", **TABLE_SCHEMAS["game_feed"]}
    )
    existing = table.create_if_absent().read()
    table.append(rejected.join(existing, ["feed", "response_id"], "left_anti"))


def _stage_pages(warehouse: Warehouse, feed: Feed, pages: DataFrame) -> DataFrame:
    """Write the feed's pages to its staging table and return all response ids now in the table."""
    table = warehouse.table(feed.staging).create_if_absent()
    staged = table.read()
    new_pages = pages.filter(col("feed") == feed.name).join(
        staged, "response_id", "left_anti"
    )
    if feed.keeps_old_snapshots:
        table.append(new_pages)
    else:
        all_pages = staged.unionByName(new_pages.select(*staged.columns))
        table.replace(
            all_pages.filter(
                col("retrieve_dtm") == all_pages.agg(F.max("retrieve_dtm")).scalar()
            )
        )
    return table.read().select(lit(feed.name).alias("feed"), "response_id")
