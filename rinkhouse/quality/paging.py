"""Detection of missing pages in retrievals of the paginated games feed.

A game absent from a retrieval was either deleted or on a missing page. Lists are sorted by
ascending id, so the ids on either side of a gap bound the known games it may contain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from rinkhouse.functions.json import JsonPath
from rinkhouse.loads.snapshots import GAMES, parse_responses
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.rows import union_all
from rinkhouse.operators.sequences import with_preceding_aggregates
from rinkhouse.operators.shred import shred
from rinkhouse.session import run_concurrently
from rinkhouse.sources.folders import materialize
from rinkhouse.warehouse import Warehouse

IDS_PER_BUCKET = 256

_RETRIEVAL = ["list_id", "retrieve_dtm"]
_GAP = [*_RETRIEVAL, "first_offset"]


def find_missing_pages(warehouse: Warehouse) -> DataFrame:
    """Return one row per contiguous offset range that no valid response in a retrieval covers.

    Games from earlier retrievals that may fall within a gap are counted in ``unseen_games`` and
    written to the table of the same name. They must not be treated as deleted.
    """
    responses = parse_responses(warehouse.read("paged_game_feed"))
    page_columns = [*_RETRIEVAL, "page_offset", "list_total", "element_count"]
    elements = shred(
        responses, JsonPath("elements"), GAMES.fields[:1], page_columns, outer=True
    )
    elements = materialize(elements, "listed-ids")
    gaps, known_games = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            _find_gaps(materialize(_summarize_page_offsets(elements), "positions")),
            "gaps",
        ),
        lambda: materialize(_bucket_known_games(elements), "listed-games"),
    )
    unseen_games = materialize(_find_games_in_gaps(gaps, known_games), "unseen-games")
    warehouse.table("unseen_games").replace(
        unseen_games.drop("first_offset").distinct()
    )
    counts = unseen_games.groupBy(_GAP).agg(count("*").alias("unseen_games"))
    return gaps.join(counts, _GAP, "left").fillna(0, ["unseen_games"])


def _summarize_page_offsets(elements: DataFrame) -> DataFrame:
    """Aggregate responses by requested offset, adding an empty sentinel page at the list's end."""
    end_offset = when(
        col("element_count") > 0, col("page_offset") + col("element_count")
    )
    totals = elements.groupBy(_RETRIEVAL).agg(F.max("list_total").alias("list_total"))
    sentinels = totals.withColumns(
        {"page_offset": col("list_total"), "element_count": lit(0)}
    )
    page_stats = (
        union_all([elements, sentinels])
        .groupBy(*_RETRIEVAL, "page_offset")
        .agg(
            F.max(end_offset).alias("reach"),
            count_if(isnull("element_count")).alias("failures"),
            F.min("game_id").alias("least_id"),
            F.max("game_id").alias("greatest_id"),
        )
    )
    return join_lookup(page_stats, totals, _RETRIEVAL)


def _find_gaps(page_stats: DataFrame) -> DataFrame:
    """Group offsets past the end of all preceding pages into the gap that starts at that end."""
    offset = col("page_offset")
    first_offset = col("first_offset")
    running_maxima = with_preceding_aggregates(
        page_stats, _RETRIEVAL, ["page_offset"], maxima=["reach", "greatest_id"]
    )
    running_maxima = materialize(
        running_maxima.withColumn("backwards", bitwise_not(offset)), "positions"
    )
    is_in_gap = isnull("reach") & (offset < col("list_total"))
    return (
        with_preceding_aggregates(
            running_maxima, _RETRIEVAL, ["backwards"], minima=["least_id"]
        )
        .withColumn("first_offset", greatest("preceding_reach", lit(0)))
        .filter(offset.between(first_offset, col("list_total")))
        .groupBy(_GAP)
        .agg(
            (F.max(offset) - first_offset).alias("missing_elements"),
            F.max("list_total").alias("list_total"),
            F.sum(when(is_in_gap, col("failures")).otherwise(0)).alias(
                "failed_responses"
            ),
            F.max("preceding_greatest_id").alias("lower_game_id"),
            F.min(least("preceding_least_id", "least_id")).alias("upper_game_id"),
        )
        .filter(col("missing_elements") > 0)
    )


def _bucket_known_games(elements: DataFrame) -> DataFrame:
    """Return each list's game ids with their ``first_seen`` time, bucketed in id order."""
    games = (
        elements.filter(isnotnull("game_id"))
        .groupBy("list_id", "game_id")
        .agg(F.min("retrieve_dtm").alias("first_seen"), lit(1).alias("ids"))
    )
    bucket = expr(f"preceding_ids div {IDS_PER_BUCKET}").alias("bucket")
    ranked = with_preceding_aggregates(games, ["list_id"], ["game_id"], sums=["ids"])
    return ranked.select("list_id", "game_id", "first_seen", bucket)


def _find_games_in_gaps(gaps: DataFrame, known_games: DataFrame) -> DataFrame:
    """Range join gaps to known games by bucket, so each gap is only compared with nearby ids."""
    last_buckets = known_games.groupBy("list_id").agg(
        F.max("bucket").alias("last_bucket")
    )
    bounded_gaps = join_lookup(gaps, last_buckets, "list_id")
    for side in ("lower", "upper"):
        buckets = known_games.drop("first_seen").toDF(
            "list_id", f"{side}_game_id", f"{side}_bucket"
        )
        bounded_gaps = join_lookup(
            bounded_gaps, buckets, buckets.columns[:2], "left", skewed_like=gaps
        )
    bucket_range = sequence(
        zeroifnull("lower_bucket"), coalesce("upper_bucket", "last_bucket")
    )
    game_id, lower_id, upper_id = (
        col(f"{prefix}game_id") for prefix in ("", "lower_", "upper_")
    )
    return (
        bounded_gaps.withColumn("bucket", explode(bucket_range))
        .join(known_games, ["list_id", "bucket"])
        .filter(
            (lower_id.isNull() | (game_id > lower_id))
            & (upper_id.isNull() | (game_id < upper_id))
        )
        .filter(col("first_seen") < col("retrieve_dtm"))
        .select(*_GAP, "game_id")
    )
