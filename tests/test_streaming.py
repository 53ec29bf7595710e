"""Tests that streams handle out-of-order rows across micro-batches and recover from interruption."""

import json
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rinkhouse import Warehouse
from rinkhouse.analytics import first_to_n
from rinkhouse.loads.plays import play_rows, roster_rows
from rinkhouse.plans import loads_sql, streams, streams_sql
from rinkhouse.plans.loads import first_load_to_win_rate
from rinkhouse.plans.shared_sql import BATCH_ELEMENTS_CTE
from rinkhouse.schemas import DOCUMENT_JSON_COLUMN
from rinkhouse.sources.ranges import MAX_APPENDS
from rinkhouse.streaming import loads, monitors
from rinkhouse.streaming.runner import (
    MicroBatch,
    TableRewrittenError,
    stream_table,
    read_stream,
)
from rinkhouse.streaming.sinks import UpsertSink
from tests.support import (
    assert_matches_sql,
    day,
    connect_duckdb,
    make_finished_game,
    create_table_df,
    goals,
    make_response,
    collect_sorted_rows,
    staged,
    stopped_at,
    append_rows,
)


@pytest.fixture
def shuffled(spark, league, tmp_path):
    """Return a factory that streams a table's rows in random order over three micro-batches."""

    def make_stream(table_name):
        arrow_table = pq.read_table(f"{league}/{table_name}.parquet")
        indices = random.Random(11).sample(range(len(arrow_table)), len(arrow_table))
        (tmp_path / table_name).mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table.take(indices[part::3]),
                tmp_path / table_name / f"{part}.parquet",
            )
        return read_stream(
            spark, str(tmp_path / table_name), table_name, files_per_batch=1
        )

    return make_stream


@pytest.fixture
def copy(spark, league, warehouse):
    return Warehouse(spark, warehouse.root, base=Warehouse(spark, league))


@pytest.fixture(
    params=[False, True], ids=["stopped before a write", "stopped after a write"]
)
def run_with_stop(request):
    def run(start_query, table_name):
        with stopped_at(table_name, write=2, after=request.param):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_merge_games_matches_sql_after_restart(copy, league, shuffled, run_with_stop):
    responses_df = shuffled("game_feed")
    run_with_stop(lambda: loads.merge_games(copy, responses_df), "games")
    assert_matches_sql(copy.read("games"), streams_sql.STREAM_MERGE_GAMES, league)
    invalid_responses = connect_duckdb(league).sql(
        """SELECT response_id FROM game_feed
        WHERE json_type(try_cast(body AS JSON), '$.data') IS DISTINCT FROM 'ARRAY' ORDER BY 1"""
    )
    assert (
        collect_sorted_rows(copy.quarantine("responses").read(), "response_id")
        == invalid_responses.fetchall()
    )


def test_late_and_conflicting_pages_recompute_affected_games(
    spark, warehouse, tmp_path
):
    def ingest_page(response_id, retrieve_day, *games):
        elements = [
            dict(zip(("id", "gameStateId", "homeScore"), game)) for game in games
        ]
        page_df = create_table_df(
            spark,
            "game_feed",
            [make_response(response_id, day(retrieve_day), *elements)],
        )
        page_df.write.mode("append").parquet(str(tmp_path / "feed"))
        stream_df = read_stream(spark, str(tmp_path / "feed"), "game_feed")
        loads.merge_games(warehouse, stream_df).awaitTermination()
        return collect_sorted_rows(
            warehouse.read("games"), "game_id", "home_score", "create_dtm"
        )

    assert ingest_page(1, 5, (1, 7, 3), (2, 7, 1)) == [(1, 3, day(5)), (2, 1, day(5))]
    assert ingest_page(2, 6, (1, 7, 4)) == [(1, 3, day(5)), (2, 1, day(5))]
    assert ingest_page(3, 2, (1, 7, 2)) == [(1, 2, day(2)), (2, 1, day(5))]
    assert ingest_page(4, 5, (2, 7, 9)) == [(1, 2, day(2))]


def test_stage_documents_appends_each_new_document_once(
    copy, league, shuffled, run_with_stop
):
    batches_df = shuffled("fetched_batches")
    run_with_stop(lambda: loads.stage_documents(copy, batches_df), "staged_documents")

    new_ids = sorted(
        row[0]
        for row in connect_duckdb(league).sql(loads_sql.APPEND_NEW_DOCUMENTS).fetchall()
    )
    appended_rows = (
        copy.read("staged_documents").filter("staged_game_id IS NOT NULL").collect()
    )
    assert (
        sorted(
            int(json.loads(row[DOCUMENT_JSON_COLUMN])["id"]) for row in appended_rows
        )
        == new_ids
    )
    origins = collect_sorted_rows(copy.read("document_origins"))
    assert [origin[0] for origin in origins] == new_ids
    source_elements = (
        connect_duckdb(league)
        .sql(f"WITH {BATCH_ELEMENTS_CTE} FROM batch_elements")
        .fetchall()
    )
    assert set(origins) <= set(source_elements)


def test_shred_documents_matches_batch_load_after_restart(
    spark, warehouse, league, shuffled, run_with_stop
):
    stream_df = shuffled("staged_documents")
    run_with_stop(lambda: loads.shred_documents(warehouse, stream_df), "game_roster")
    documents_df = Warehouse(spark, league).read("staged_documents")
    for table_name, shred in (
        ("play_by_play", play_rows),
        ("game_roster", roster_rows),
    ):
        streamed_df = warehouse.read(table_name)
        expected_df = shred(documents_df)
        assert collect_sorted_rows(
            streamed_df.drop("update_dtm")
        ) == collect_sorted_rows(expected_df.drop("update_dtm"))


def test_shred_documents_reads_staging_appends_across_compactions(spark, warehouse):
    def make_document(game_id):
        return staged(game_id, {"id": game_id, "plays": [{}]})

    initial_df = create_table_df(spark, "staged_documents", [make_document(1)])
    initial_df.write.parquet(f"{warehouse.root}/staged_documents.parquet")
    for game_id in (2, 3):
        append_rows(warehouse, "staged_documents", [make_document(game_id)])
        warehouse.table("staged_documents").compact()
        loads.shred_documents(
            warehouse, stream_table(warehouse, "staged_documents")
        ).awaitTermination()
    for path in warehouse.table("staged_documents").unused_paths():
        shutil.rmtree(path)
    loads.shred_documents(
        warehouse, stream_table(warehouse, "staged_documents")
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read("play_by_play"), "game_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_streams_read_warehouse_written_by_batch_loads(spark, league, warehouse):
    expected = collect_sorted_rows(
        first_load_to_win_rate(spark, league, into=warehouse.root)
    )
    assert (
        expected
        and collect_sorted_rows(streams.stream_first_to_n(spark, warehouse.root))
        == expected
    )
    game_ids_df = warehouse.read("play_by_play").select("game_id").distinct()
    assert collect_sorted_rows(
        streams.stream_scoreboard(spark, warehouse.root), "game_id"
    ) == collect_sorted_rows(game_ids_df)


def test_stream_ignores_uncommitted_writes(spark, warehouse):
    table = warehouse.table("staged_documents")
    for _ in range(2):
        append_rows(
            warehouse, "staged_documents", [staged(1, {"id": 1, "plays": [{}]})]
        )
    Path(table.current_paths()[0], "_SUCCESS").unlink()
    assert collect_sorted_rows(
        streams.stream_shred_documents(spark, warehouse.root), "play_rows"
    ) == [(1,)]


def test_stream_starts_from_patched_rows_and_fails_on_later_rewrite(spark, warehouse):
    table = warehouse.table("play_by_play")
    table.replace(
        create_table_df(
            spark, "play_by_play", goals(1, (1, 0), (2, 0)) + goals(999, (0, 1))
        )
    )
    corrected_df = create_table_df(spark, "play_by_play", goals(1, (1, 0)))
    table.patch(corrected_df, lambda _: corrected_df)
    query = monitors.scoreboard(
        warehouse, stream_table(warehouse, "play_by_play"), every="1 second"
    )
    try:
        query.processAllAvailable()
        scoreboard_df = monitors.SCOREBOARD_SINK.read(warehouse)
        assert collect_sorted_rows(scoreboard_df, "game_id", "home_score") == [
            (1, 1),
            (999, 0),
        ]
        table.replace(corrected_df)
        with pytest.raises(StreamingQueryException, match="replaced rows"):
            query.awaitTermination(120)
    finally:
        query.stop()
    with pytest.raises(TableRewrittenError):
        monitors.scoreboard(warehouse, stream_table(warehouse, "play_by_play"))


def test_micro_batches_with_default_game_touch_only_affected_partitions(
    spark, warehouse
):
    default_game_id = 15_500
    landing_dir = Path(f"{warehouse.root}-landing")
    landing_dir.mkdir()
    for batch_id, goal in enumerate(
        goals(default_game_id, *((n % 3, 0) for n in range(30)))
    ):
        batch_df = create_table_df(
            spark, "play_by_play", [goal, *goals(1_000 * batch_id, (0, 1))]
        )
        pq.write_table(batch_df.toArrow(), landing_dir / f"{batch_id:02d}.parquet")
    games_df = create_table_df(
        spark, "games", [make_finished_game(n, 1, 0) for n in range(0, 30_000, 500)]
    )
    stream_df = read_stream(spark, str(landing_dir), "play_by_play", files_per_batch=1)
    monitors.win_rates(warehouse, stream_df, games_df).awaitTermination()

    expected_df = first_to_n.win_rates(spark.read.parquet(str(landing_dir)), games_df)
    assert collect_sorted_rows(warehouse.read("live_win_rates")) == collect_sorted_rows(
        expected_df
    )
    scores_table = warehouse.table("streamed_scores", {"game_id": "bigint"})
    scanned_dirs = {
        Path(file).parent for file in scores_table.read_around(batch_df).inputFiles()
    }
    assert len(scanned_dirs) <= MAX_APPENDS + 2
    patched_partitions = [
        path.name for path in Path(scores_table.path).glob("*-patch/id_range=*")
    ]
    assert {
        name for name in patched_partitions if patched_partitions.count(name) > 1
    } == {"id_range=60"}


def test_win_rates_match_sql_after_restart(copy, league, shuffled, run_with_stop):
    plays_df = shuffled("play_by_play")
    run_with_stop(
        lambda: monitors.win_rates(copy, plays_df, copy.read("games")), "live_win_rates"
    )
    assert_matches_sql(
        copy.read("live_win_rates"), streams_sql.STREAM_FIRST_TO_N, league
    )


def test_scoreboard_matches_sql_after_restart(
    warehouse, league, shuffled, run_with_stop
):
    plays_df = shuffled("play_by_play")
    run_with_stop(lambda: monitors.scoreboard(warehouse, plays_df), "scoreboard")
    assert_matches_sql(
        monitors.SCOREBOARD_SINK.read(warehouse), streams_sql.STREAM_SCOREBOARD, league
    )


def test_late_play_does_not_overwrite_newer_scoreboard_state(spark, warehouse):
    warehouse.table("play_by_play").create_if_absent()
    query = monitors.scoreboard(
        warehouse, stream_table(warehouse, "play_by_play"), every="1 second"
    )
    try:
        for play in reversed(goals(1, (1, 0), (1, 1))):
            append_rows(warehouse, "play_by_play", [play])
            query.processAllAvailable()
            assert monitors.SCOREBOARD_SINK.read(warehouse).collect() == [
                (1, 20, None, 1, 1, 0, 0)
            ]
    finally:
        query.stop()


def test_fetch_health_matches_sql_after_restart(
    warehouse, league, shuffled, run_with_stop
):
    responses_df = shuffled("source_replies")
    run_with_stop(
        lambda: monitors.fetch_health(warehouse, responses_df), "fetch_health"
    )
    hourly_health_df = monitors.FETCH_HEALTH_SINK.read(warehouse)
    assert_matches_sql(hourly_health_df, streams_sql.STREAM_FETCH_HEALTH, league)


def test_late_play_retracts_published_first_to_n_result(spark, warehouse, tmp_path):
    first_play, second_play = goals(1, (2, 2), (2, 1))
    games_df = create_table_df(spark, "games", [make_finished_game(1, 3, 2)])
    landing_dir = str(tmp_path / "plays")
    published_results = []
    for play in (second_play, first_play):
        create_table_df(spark, "play_by_play", [play]).write.mode("append").parquet(
            landing_dir
        )
        stream_df = read_stream(spark, landing_dir, "play_by_play")
        monitors.win_rates(warehouse, stream_df, games_df).awaitTermination()
        published_results.append(collect_sorted_rows(warehouse.read("live_win_rates")))
    assert published_results == [[(1, 1, 0, 100.0)], []]


def test_upsert_sink_periodically_compacts_superseded_rows(spark, warehouse):
    sink = UpsertSink("latest", "id", {"id": "bigint", "value": "int"}, max_parts=2)
    for batch_id in range(3):
        batch_df = spark.range(3 - batch_id).selectExpr("id", f"{batch_id} AS value")
        sink.write(warehouse, MicroBatch(batch_df, batch_id, f"batch_{batch_id}"))
    assert collect_sorted_rows(sink.read(warehouse)) == [(0, 2), (1, 1), (2, 0)]
    assert warehouse.read("latest").count() == 3
