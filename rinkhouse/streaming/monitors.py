"""Streaming aggregates: the scoreboard, first-to-N win rates and backfill health metrics."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from rinkhouse.analytics.first_to_n import (
    OUTCOME_COLUMNS,
    plays_with_outcome,
    scored_and_won,
    with_scored_points,
    with_win_pct,
)
from rinkhouse.functions.conditions import all_not_null, any_not_null
from rinkhouse.functions.ordering import nulls_last_key
from rinkhouse.loads.backfill import classify_responses
from rinkhouse.operators.joins import join_lookup
from rinkhouse.operators.sequences import with_previous
from rinkhouse.schemas import (
    PLAY_KEY_COLUMNS,
    PLAY_ORDER_COLUMNS,
    SCORES,
    SHOT_COUNT_COLUMNS,
)
from rinkhouse.streaming.runner import MicroBatch, StreamSource, start
from rinkhouse.streaming.sinks import UpsertSink
from rinkhouse.warehouse import Warehouse

HTTP_TOO_MANY_REQUESTS = 429

_SCOREBOARD_COUNTERS = ("home_score", "away_score", "home_shots", "away_shots")
_RESPONSE_CATEGORIES = (
    "accepted",
    "bad_documents",
    "throttled",
    "http_errors",
    "timeouts",
)
_SCORE_ORDER_COLUMNS = (*PLAY_ORDER_COLUMNS, *SCORES, *OUTCOME_COLUMNS)
_STREAMED_SCORES_SCHEMA = dict.fromkeys(
    (*PLAY_KEY_COLUMNS, *SCORES, *OUTCOME_COLUMNS, "micro_batch"), "bigint"
)

SCOREBOARD_SINK = UpsertSink(
    "scoreboard",
    "game_id",
    dict.fromkeys(
        ("game_id", "last_sort_order", "current_period", *_SCOREBOARD_COUNTERS),
        "bigint",
    ),
)
FETCH_HEALTH_SINK = UpsertSink(
    "fetch_health",
    "window_start",
    {"window_start": "timestamp_ntz"}
    | dict.fromkeys(("requests", "retries", *_RESPONSE_CATEGORIES), "bigint"),
)


def scoreboard(
    warehouse: Warehouse, plays: StreamSource, every: str | None = None
) -> StreamingQuery:
    """Upsert each game's latest period, score and shot counts into `SCOREBOARD_SINK`.

    Plays are compared by play order rather than arrival order, so a late play cannot overwrite
    newer values. The streaming state is one small row per game.
    """
    write_batch = partial(SCOREBOARD_SINK.write, warehouse)
    return start(
        warehouse,
        SCOREBOARD_SINK.name,
        plays,
        write_batch,
        every,
        _aggregate_scoreboards,
    )


def fetch_health(
    warehouse: Warehouse, replies: StreamSource, every: str | None = None
) -> StreamingQuery:
    """Upsert response counts per category and one-hour tumbling window into `FETCH_HEALTH_SINK`."""
    write_batch = partial(FETCH_HEALTH_SINK.write, warehouse)
    return start(
        warehouse,
        FETCH_HEALTH_SINK.name,
        replies,
        write_batch,
        every,
        _aggregate_hourly_responses,
    )


def win_rates(
    warehouse: Warehouse,
    plays: StreamSource,
    games: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``live_win_rates`` to match the batch result for the plays so far.

    A late play changes how adjacent plays are counted, so a game's scoring plays must be retained.
    They are stored in a table rather than in per-game state, which would put a hot key in one task.
    Each micro-batch reads the ID ranges of its games, recomputes those games from their earliest
    new play onward, and applies the delta.
    """
    score_log = warehouse.table("streamed_scores", _STREAMED_SCORES_SCHEMA)
    rates = warehouse.table("live_win_rates").create_if_absent()

    def process_batch(batch: MicroBatch) -> None:
        scores = plays_with_outcome(batch.rows.distinct(), games)
        incoming = score_log.append(
            scores.withColumn("micro_batch", lit(batch.number)), batch.label
        )
        deltas = _compute_count_deltas(
            _get_affected_rows(score_log.read_around(incoming), incoming), batch.number
        )
        totals = (
            deltas.unionByName(rates.read().drop("win_pct"))
            .groupBy("scored_point")
            .agg(
                F.sum("won_cnt").alias("won_cnt"),
                F.sum("no_won_cnt").alias("no_won_cnt"),
            )
            .filter(col("won_cnt") + col("no_won_cnt") > 0)
        )
        rates.replace(with_win_pct(totals), batch.label)
        score_log.absorb_appends()

    def filter_scoring_plays(df: DataFrame) -> DataFrame:
        return df.filter(any_not_null(*SCORES)).select(*PLAY_KEY_COLUMNS, *SCORES)

    return start(
        warehouse, "win_rates", plays, process_batch, every, filter_scoring_plays
    )


def _aggregate_scoreboards(plays: DataFrame) -> DataFrame:
    def get_latest_values(*columns: str) -> list[Column]:
        latest = F.max(
            when(all_not_null(*columns), nulls_last_key(*PLAY_ORDER_COLUMNS, *columns))
        )
        return [latest[name] for name in columns]

    counters = zip(
        _SCOREBOARD_COUNTERS,
        get_latest_values(*SCORES) + get_latest_values(*SHOT_COUNT_COLUMNS),
    )
    return (
        plays.filter(all_not_null("game_id", "play_sort_order"))
        .groupBy("game_id")
        .agg(
            F.max("play_sort_order").alias("last_sort_order"),
            get_latest_values("play_period_num")[0].alias("current_period"),
            *(coalesce(value, lit(0)).alias(name) for name, value in counters),
        )
    )


def _aggregate_hourly_responses(replies: DataFrame) -> DataFrame:
    outcome = col("outcome")
    is_throttled = col("http_status") == HTTP_TOO_MANY_REQUESTS
    return (
        classify_responses(replies)
        .groupBy(window("retrieve_dtm", "1 hour"))
        .agg(
            count("*").alias("requests"),
            count_if(col("attempt") > 1).alias("retries"),
            count_if(outcome == "staged").alias("accepted"),
            count_if(outcome == "bad_document").alias("bad_documents"),
            count_if(is_throttled).alias("throttled"),
            count_if((outcome == "http_error") & ~is_throttled).alias("http_errors"),
            count_if(outcome == "no_reply").alias("timeouts"),
        )
        .withColumn("window_start", col("window.start"))
    )


def _get_affected_rows(score_log: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each affected game's rows from its earliest new row onward, plus the preceding row."""
    sort_key = nulls_last_key(*_SCORE_ORDER_COLUMNS)
    start_keys = incoming.groupBy("game_id").agg(F.min(sort_key).alias("start"))
    history = join_lookup(score_log, start_keys, "game_id")
    is_earlier = sort_key < col("start")
    last_row = max_by(struct(*score_log.columns), sort_key).alias("last")
    preceding_rows = (
        history.filter(is_earlier).groupBy("game_id").agg(last_row).select("last.*")
    )
    return preceding_rows.unionByName(history.filter(~is_earlier).drop("start"))


def _compute_count_deltas(history: DataFrame, batch_id: int) -> DataFrame:
    """Return first-to-N counts, weighted +1 including this micro-batch and -1 excluding it."""
    signs = when(col("micro_batch") < batch_id, lit([1, -1])).otherwise(lit([1]))
    signed_rows = history.select(
        *PLAY_KEY_COLUMNS, *SCORES, *OUTCOME_COLUMNS, explode(signs).alias("sign")
    ).distinct()
    lagged_scores = with_previous(
        signed_rows, ["game_id", "sign"], _SCORE_ORDER_COLUMNS, SCORES, default=0
    )
    sign, won = col("sign"), scored_and_won()
    return (
        with_scored_points(lagged_scores)
        .filter(col("scored_first") == 1)
        .withColumns({"won_cnt": sign * won, "no_won_cnt": sign * (1 - won)})
        .select("scored_point", "won_cnt", "no_won_cnt")
    )
