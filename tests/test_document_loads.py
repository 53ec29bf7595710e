"""Tests for fetching, staging and shredding game documents. The malformed responses are synthetic."""

import json
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from rinkhouse import Warehouse
from rinkhouse.loads import backlog, documents, plays
from rinkhouse.loads.auto_shred import (
    auto_shred,
    get_auto_table,
    describe_columns,
    get_unmapped_table,
)
from rinkhouse.loads.backfill import Backfill
from rinkhouse.loads.refresh import LOADED_TABLES, refresh
from rinkhouse.operators import layouts
from rinkhouse.plans import loads, loads_sql
from rinkhouse.quality.documents import validate_staging
from rinkhouse.schemas import DOCUMENT_JSON_COLUMN
from rinkhouse.sources.fetch import fetch_with_retries
from rinkhouse.sources.folders import materialize
from rinkhouse.sources.tables import Table
from rinkhouse.sources.transports import RecordedTransport
from tests.support import (
    assert_matches_sql,
    day,
    connect_duckdb,
    make_finished_game,
    create_table_df,
    make_response,
    get_row_groups,
    collect_sorted_rows,
    staged,
    stopped_at,
    append_rows,
    walk_json,
)


@dataclass(frozen=True)
class SpyTransport(RecordedTransport):
    """Transport that replays recorded responses and tracks the game IDs requested by each job."""

    asked: list[list[int]] = field(default_factory=list)

    def send(self, requests):
        self.asked.append(sorted(row.game_id for row in requests.collect()))
        return super().send(requests)


def reply(game_id, attempt=1, status=200, body=None):
    response_body = json.dumps({"id": game_id, "plays": [{}]}) if body is None else body
    return {
        "game_id": game_id,
        "attempt": attempt,
        "http_status": status,
        "body": response_body,
    }


def service(spark, responses, **options):
    return SpyTransport(create_table_df(spark, "source_replies", responses), **options)


def staged_ids(warehouse):
    return [
        n
        for (n,) in collect_sorted_rows(
            documents.get_staged_game_ids(warehouse.read("staged_documents"))
        )
    ]


def make_document_with_plays(game_id, *sort_orders):
    return {"id": game_id, "plays": [{"sortOrder": order} for order in sort_orders]}


def test_null_document_id_does_not_exclude_pending_games(spark, warehouse):
    other_games = [
        make_finished_game(4, 0, 0, game_type=4),
        make_finished_game(5, 0, 0, game_state_id=1),
        {"game_id": 6},
    ]
    append_rows(
        warehouse,
        "games",
        [make_finished_game(n, 0, 0) for n in (1, 2, 3)] + other_games,
    )
    assert loads.backlog_all_layers(spark, warehouse.root).collect() == [(3,)]
    append_rows(
        warehouse,
        "staged_documents",
        [staged(1, {"id": "2"}), staged(2, {}), staged(3, None)],
    )
    assert collect_sorted_rows(backlog.find_unstaged_games(warehouse)) == [(1,), (3,)]
    assert collect_sorted_rows(
        backlog.find_unstaged_games(warehouse, game_types=[4])
    ) == [(4,)]


def test_interrupted_backfill_resumes_from_staged_ids(spark, warehouse):
    append_rows(warehouse, "games", [make_finished_game(n, 0, 0) for n in range(250)])
    append_rows(
        warehouse, "staged_documents", [staged(n, {"id": n}) for n in range(20)]
    )
    transport = service(spark, map(reply, range(250)), requests_per_job=100)
    backfill = Backfill(warehouse, transport)

    with stopped_at("staged_documents", after=True):
        backfill.run()
    assert backfill.run().count() == 130
    assert backfill.run().count() == 0
    assert transport.asked == [
        list(range(*bounds)) for bounds in ((20, 120), (120, 220), (220, 250))
    ]
    assert staged_ids(warehouse) == list(range(250))
    staged_df = warehouse.read("staged_documents")
    assert staged_df.select("document_id").distinct().count() == 250
    assert [
        size
        for _, size in collect_sorted_rows(staged_df.groupBy("retrieve_dtm").count())
    ] == [20, 100, 100, 30]


def test_interrupted_backfill_of_recorded_responses_keeps_committed_batches(
    spark, warehouse
):
    append_rows(warehouse, "games", [make_finished_game(n, 0, 0) for n in range(250)])
    with stopped_at("staged_documents", write=2):
        Backfill(warehouse, service(spark, map(reply, range(250))), batch_size=10).run()
    assert staged_ids(warehouse) == list(range(200))


def test_fetch_runs_in_batches_and_stops_when_no_requests_are_pending(spark):
    transport = service(
        spark, [*map(reply, (0, 1, 2, 4)), reply(3, 2)], requests_per_job=2
    )
    responses_df = fetch_with_retries(
        spark.range(5).toDF("game_id"), "game_id", "{game_id}", transport
    )
    assert collect_sorted_rows(responses_df, "game_id", "attempt") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 1),
    ]
    assert transport.asked == [[0, 1], [2, 3], [4], [3]]


def test_failed_games_are_quarantined_and_stay_pending(spark, warehouse):
    append_rows(warehouse, "games", [make_finished_game(n, 0, 0) for n in range(1, 8)])
    responses = [
        reply(1),
        reply(2, status=500),
        reply(3, status=None),
        reply(4, body='{"id": 1}'),
    ]
    responses += [reply(5, body='{"id": 5'), reply(6, body='{"id": "6"}')]
    outcomes_df = Backfill(warehouse, service(spark, responses)).run()
    failures = [
        (2, "http_error"),
        (3, "no_reply"),
        (4, "bad_document"),
        (5, "bad_document"),
    ]
    quarantined_df = warehouse.quarantine("backfill").read()
    assert collect_sorted_rows(quarantined_df, "game_id", "outcome") == [
        *failures,
        (7, "no_reply"),
    ]
    accepted_df = outcomes_df.filter("outcome = 'staged'")
    assert collect_sorted_rows(accepted_df, "game_id", "play_count") == [(1, 1), (6, 0)]
    assert collect_sorted_rows(
        backlog.find_unstaged_games(warehouse)
    ) == collect_sorted_rows(quarantined_df, "game_id")


def test_draining_stops_after_a_pass_without_progress(spark, warehouse):
    append_rows(warehouse, "games", [make_finished_game(n, 0, 0) for n in (1, 2, 3)])
    transport = service(spark, [reply(1), reply(1, 2), reply(2, 2), reply(3, 4)])
    result_df = Backfill(warehouse, transport).run_until_drained()
    expected = [(1, 1, "staged"), (2, 2, "staged"), (3, 3, "no_reply")]
    assert collect_sorted_rows(result_df, "game_id", "attempt", "outcome") == expected
    assert transport.asked == [[1, 2, 3], [2, 3], [3]]
    assert staged_ids(warehouse) == [1, 2]


@pytest.mark.parametrize("stop", ["staged_documents", "fetched_batches"])
def test_batches_are_staged_exactly_once_before_buffer_is_cleared(warehouse, stop):
    first_version = {
        "id": 2,
        "z": 'Zoë "\n',
        "a": [1.5, None, {"deep": True}],
        "plays": [None, {}],
    }
    batches = {
        1: (day(3), json.dumps([{"id": 2, "version": "later"}, {"id": "3"}])),
        2: (
            day(2),
            json.dumps([None, {"id": 1}, first_version, {"id": 2}, {"error": "busy"}]),
        ),
        3: (day(2), '{"id": 4}'),
        4: (day(2), "[]"),
    }
    rows = (
        {"batch_id": n, "retrieve_dtm": ts, DOCUMENT_JSON_COLUMN: body}
        for n, (ts, body) in batches.items()
    )
    append_rows(warehouse, "fetched_batches", rows)
    append_rows(warehouse, "staged_documents", [staged(1, {"id": 1}), staged(2, {})])

    with stopped_at(stop):
        documents.drain_batch_buffer(warehouse)
    assert warehouse.read("fetched_batches").count() == 4
    documents.drain_batch_buffer(warehouse)
    assert documents.drain_batch_buffer(warehouse).isEmpty()

    assert staged_ids(warehouse) == [1, 2, 3, None]
    appended_row = (
        warehouse.read("staged_documents").filter("staged_game_id = 2").first()
    )
    assert (
        json.loads(appended_row[DOCUMENT_JSON_COLUMN]),
        appended_row.retrieve_dtm,
    ) == (first_version, day(2))
    rejected_df = warehouse.quarantine("fetched_batches").read()
    expected = [(2, 0, "no_id"), (2, 4, "no_id"), (3, None, "no_array")]
    assert (
        collect_sorted_rows(rejected_df, "batch_id", "element_index", "reason")
        == expected
    )
    assert warehouse.read("fetched_batches").isEmpty()


def test_failed_rebuild_preserves_existing_table(warehouse):
    append_rows(
        warehouse, "staged_documents", [staged(1, make_document_with_plays(1, 5))]
    )
    plays.rebuild_plays(warehouse, strict=True)
    append_rows(
        warehouse, "staged_documents", [staged(2, make_document_with_plays(2, "n/a"))]
    )
    with pytest.raises(Exception, match="Cannot read play_sort_order"):
        plays.rebuild_plays(warehouse, strict=True)
    assert collect_sorted_rows(
        warehouse.read("play_by_play"), "game_id", "play_sort_order"
    ) == [(1, 5)]
    (first_ts,), (second_ts,) = collect_sorted_rows(
        plays.rebuild_plays(warehouse), "update_dtm"
    )
    assert first_ts is not None and first_ts == second_ts


def test_plays_are_updated_only_from_newer_documents(warehouse):
    existing_plays = [
        {"game_id": n, "period_num": 3, "create_dtm": day(5)}
        for n in (1, 1, 2, 3, None)
    ]
    append_rows(warehouse, "play_by_play", existing_plays)
    versions = [(1, [11], 6), (1, [12, 13], 7), (1, [], 8)]
    versions += [(2, [21], 5), (4, [41], 1), (None, [9], 9)]
    rows = (
        staged(n, make_document_with_plays(g, *orders), day(d))
        for n, (g, orders, d) in enumerate(versions)
    )
    append_rows(warehouse, "staged_documents", rows)
    unchanged_rows = collect_sorted_rows(
        warehouse.read("play_by_play").filter("game_id IS DISTINCT FROM 1")
    )

    summary = collect_sorted_rows(
        plays.update_plays(warehouse), "game_id", "action", "play_rows"
    )
    assert summary[:3] == [(1, "replaced", 2), (2, "kept", 1), (3, "kept", 1)]
    assert summary[3:] == [(4, "added", 1), (None, "kept", 1)]
    table = warehouse.table("play_by_play")
    assert set(unchanged_rows) < set(collect_sorted_rows(table.read()))

    paths = table.current_paths()
    assert collect_sorted_rows(
        plays.update_plays(warehouse).select("action").distinct()
    ) == [("kept",)]
    append_rows(
        warehouse, "staged_documents", [staged(9, make_document_with_plays(5, 51))]
    )
    plays.update_plays(warehouse)
    assert table.current_paths()[:-1] == paths


@pytest.mark.parametrize(
    "after", [False, True], ids=["stopped before", "stopped after"]
)
def test_replacing_game_rewrites_only_its_id_range_partition(spark, warehouse, after):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(table.path).rglob("*.parquet")
        }

    table = warehouse.table("play_by_play")
    game_ids = (1, 2, 5_000, 10**13, None)
    table.replace(
        create_table_df(spark, "play_by_play", [{"game_id": n} for n in game_ids * 2])
    )
    mtimes_before = get_file_mtimes()
    other_rows = collect_sorted_rows(table.read().filter("game_id IS DISTINCT FROM 1"))
    append_rows(
        warehouse,
        "staged_documents",
        [staged(1, make_document_with_plays(1, 7, 8, 9), day(2))],
    )
    with stopped_at("play_by_play", after=after):
        plays.update_plays(warehouse)
    assert table.read().filter("game_id = 1").count() == (3 if after else 2)

    plays.update_plays(warehouse)
    assert mtimes_before.items() < get_file_mtimes().items()
    written_df = spark.read.parquet(
        *map(str, get_file_mtimes().keys() - mtimes_before.keys())
    )
    assert collect_sorted_rows(written_df, "game_id") == [(1,), (1,), (1,), (2,), (2,)]
    assert len(written_df.columns) == 47
    assert (
        collect_sorted_rows(table.read().filter("game_id IS DISTINCT FROM 1"))
        == other_rows
    )


def test_staged_game_id_avoids_parsing_already_loaded_documents(warehouse):
    # The first document's JSON deliberately conflicts with its staged_game_id: parsing it would add game 9.
    rows = [staged(1, make_document_with_plays(9, 1)) | {"staged_game_id": 1}]
    rows += [
        staged(n, make_document_with_plays(n, 1), day(2)) | {"staged_game_id": n}
        for n in (2, 3)
    ]
    append_rows(warehouse, "staged_documents", rows)
    append_rows(warehouse, "play_by_play", [{"game_id": 1}, {"game_id": 2}])
    assert staged_ids(warehouse) == [1, 2, 3]
    actions = collect_sorted_rows(plays.update_plays(warehouse), "game_id", "action")
    assert actions == [(1, "kept"), (2, "replaced"), (3, "added")]


def test_compaction_keeps_latest_row_without_merging_duplicates(warehouse):
    def make_play(created_day, reason, duration, event_id=None, game_id=1):
        details = {"play_detail_reason": reason, "play_detail_duration": duration}
        return {
            "game_id": game_id,
            "play_event_id": event_id,
            "create_dtm": day(created_day),
            **details,
        }

    rows = [
        make_play(1, "A", 1),
        make_play(2, None, 2),
        make_play(2, "a", 3),
        make_play(2, "Z", None),
    ]
    rows += [make_play(1, "x", 4, event_id=7), make_play(1, "y", 5, game_id=None)]
    append_rows(warehouse, "play_by_play", rows)
    with stopped_at("play_by_play"):
        plays.compact_plays(warehouse)
    columns = ("play_detail_reason", "play_detail_duration", "copies")
    assert collect_sorted_rows(plays.compact_plays(warehouse), *columns) == [
        ("Z", None, 4),
        ("x", 4, 1),
    ]
    assert collect_sorted_rows(plays.compact_plays(warehouse), *columns) == [
        ("Z", None, 1),
        ("x", 4, 1),
    ]
    table_paths = warehouse.table("play_by_play").current_paths()
    assert len(warehouse.spark.read.parquet(*table_paths).columns) == 47
    assert collect_sorted_rows(
        warehouse.quarantine("play_by_play").read(), "play_detail_reason"
    ) == [("y",)]


def test_invalid_documents_are_quarantined_with_raw_json(warehouse):
    valid_document = {"id": 1, "plays": [{}], "rosterSpots": [None]}
    payloads = [
        valid_document,
        "{",
        [valid_document],
        valid_document,
        {"id": 9},
        {"id": 2},
        {"id": 3, "plays": [None]},
    ]
    rows = [staged(n, payload) for n, payload in enumerate(payloads)]
    append_rows(warehouse, "staged_documents", rows)
    append_rows(warehouse, "games", [{"game_id": n} for n in (1, 2, 3)])
    statuses = [
        "ok",
        "unreadable",
        "no_id",
        "repeated",
        "unknown_game",
        "no_plays",
        "no_roster",
    ]
    result_df = validate_staging(warehouse)
    assert collect_sorted_rows(result_df, "document_id", "verdict") == list(
        enumerate(statuses)
    )
    quarantined_df = warehouse.quarantine("staged_documents").read()
    expected = [(n, rows[n][DOCUMENT_JSON_COLUMN], statuses[n]) for n in range(1, 7)]
    assert (
        collect_sorted_rows(
            quarantined_df, "document_id", DOCUMENT_JSON_COLUMN, "verdict"
        )
        == expected
    )


def test_interrupted_initial_load_keeps_staged_documents_and_returns_same_result(
    spark, league, warehouse
):
    with stopped_at("play_by_play"):
        loads.first_load_to_win_rate(spark, league, into=warehouse.root)
    staged_rows = collect_sorted_rows(warehouse.read("staged_documents"))
    assert staged_rows
    result_df = loads.first_load_to_win_rate(spark, league, into=warehouse.root)
    assert collect_sorted_rows(warehouse.read("staged_documents")) == staged_rows
    assert_matches_sql(
        result_df, loads_sql.FIRST_LOAD_TO_WIN_RATE, league, ordered=True
    )


def test_restarted_refresh_matches_uninterrupted_refresh(spark, league, warehouse):
    source = Warehouse(spark, league)
    transport = RecordedTransport(source.read("source_replies"))
    baseline = source.working_copy()
    interrupted = Warehouse(spark, warehouse.root, base=source)
    refresh(baseline, transport)
    with stopped_at("games", after=True):
        refresh(interrupted, transport)
    refresh(interrupted, transport)
    for name in LOADED_TABLES:
        is_feed_table = name in ("games", "teams", "seasons")
        ignored_columns = (
            () if is_feed_table else ("retrieve_dtm", "create_dtm", "update_dtm")
        )
        expected_df, actual_df = (
            wh.read(name).drop(*ignored_columns) for wh in (baseline, interrupted)
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df), name


def test_refresh_rebuilds_plays_and_rosters_without_reparsing(spark, warehouse):
    games = [{"id": n, "gameType": 2, "gameStateId": 7} for n in (1, 2)]
    for feed in ("game_feed", "team_feed", "season_feed"):
        append_rows(warehouse, feed, [make_response(1, day(1), *games)])
    # The underflowing exponent and the truncated JSON are synthetic edge cases.
    existing_document = {
        "id": 1,
        "plays": [{"eventId": "1e-999999999"}],
        "rosterSpots": [{"playerId": 5}],
    }
    append_rows(
        warehouse, "staged_documents", [staged(-2, existing_document), staged(-1, "{")]
    )
    transport = service(spark, [reply(1), reply(2)])
    with patch.object(
        Table, "replace", autospec=True, side_effect=Table.replace
    ) as replace_spy:
        refresh(warehouse, transport)

    assert transport.asked == [[2]]
    assert set(
        collect_sorted_rows(warehouse.read("play_by_play"), "game_id", "play_event_id")
    ) == {
        (1, 0),
        (2, None),
    }
    assert collect_sorted_rows(
        warehouse.read("game_roster"), "game_id", "player_id"
    ) == [(1, 5)]
    input_files = [
        path
        for call in replace_spy.call_args_list
        for path in call.args[1].inputFiles()
    ]
    assert not any("/staged_documents/" in path for path in input_files)


def read_auto_tables(warehouse):
    return {
        layout.name: get_auto_table(warehouse, layout).read()
        for layout in auto_shred(warehouse)
    }


def test_auto_shred_infers_tables_column_names_and_types(warehouse):
    document = {
        "id": 1,
        "Id": "x",
        "a.b": 1.5,
        "gameDate": "2024-01-02",
        "unset": None,
        "ok": True,
    }
    document["plays"] = [
        {"awaySOG": 1, "clip": {"angles": ["net", "bench"]}},
        None,
        {"awaySOG": 2},
    ]
    append_rows(
        warehouse,
        "staged_documents",
        [staged(1, document), staged(2, [[7]]), staged(3, "{")],
    )
    tables = read_auto_tables(warehouse)
    assert set(tables) == {
        "root",
        "plays",
        "plays_clip_angles",
        "elements",
        "elements_2",
    }
    assert tables["root"].filter("document_id = 1").first().asDict() == {
        "document_id": 1,
        "id": 1,
        "id_2": "x",
        "a_b": 1.5,
        "game_date": date(2024, 1, 2),
        "ok": True,
        "rescued": {},
    }
    assert collect_sorted_rows(tables["plays"], "index_1", "away_sog") == [
        (0, 1),
        (1, None),
        (2, 2),
    ]
    angles = collect_sorted_rows(tables["plays_clip_angles"].drop("rescued"))
    assert angles == [(1, 0, 0, "net"), (1, 0, 1, "bench")]
    assert collect_sorted_rows(tables["elements_2"].drop("rescued")) == [(2, 0, 0, 7)]


def test_auto_shred_evolves_schema_rescues_type_mismatches_and_recovers_from_failure(
    warehouse,
):
    append_rows(warehouse, "staged_documents", [staged(1, {"plays": [{"x": 1}]})])
    auto_shred(warehouse)
    new_document = {"plays": [{"x": "2", "zone": "D"}, {"x": 2.5}, {"x": "n/a"}]}
    append_rows(warehouse, "staged_documents", [staged(2, new_document)])
    with stopped_at("auto/root"):
        auto_shred(warehouse)
    assert read_auto_tables(warehouse)["plays"].orderBy(
        "document_id", "index_1"
    ).collect() == [
        (1, 0, 1, None, {}),
        (2, 0, 2, "D", {}),
        (2, 1, None, None, {"x": "2.5"}),
        (2, 2, None, None, {"x": "n/a"}),
    ]
    assert collect_sorted_rows(describe_columns(warehouse)) == [
        ("plays", "x", "$.plays[].x", "bigint", 4, 2, 2),
        ("plays", "zone", "$.plays[].zone", "string", 4, 1, 0),
    ]


def test_auto_shred_handles_arbitrary_keys_and_mixed_type_paths(warehouse):
    plays = [{"": 1, "a`b c": 2, "Zoë": 3, "rescued": 4, "spot": 5}, {"spot": {"x": 6}}]
    append_rows(warehouse, "staged_documents", [staged(1, {"plays": plays})])
    plays_df = read_auto_tables(warehouse)["plays"].orderBy("index_1")
    columns = ("value", "a_b_c", "zo", "rescued_2", "spot", "spot_x", "rescued")
    assert plays_df.select(*columns).collect() == [
        (1, 2, 3, 4, 5, None, {}),
        (None, None, None, None, None, 6, {"spot": '{"x":6}'}),
    ]


def test_auto_shred_materializes_parsed_documents_unshredded_in_small_row_groups(
    warehouse, monkeypatch
):
    materialized_dfs = []

    def materialize_single_file(df, purpose):
        materialized_dfs.append(materialize(df.coalesce(1), purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(
        "rinkhouse.loads.auto_shred.materialize", materialize_single_file
    )
    play = {f"key{n}": n for n in range(20)}
    append_rows(
        warehouse,
        "staged_documents",
        [staged(n, {"plays": [play]}) for n in range(600)],
    )
    assert (
        collect_sorted_rows(read_auto_tables(warehouse)["plays"], *play)
        == [tuple(play.values())] * 600
    )
    row_groups = [group for df in materialized_dfs for group in get_row_groups(df)]
    assert max(group.num_rows for group in row_groups) <= 256
    assert max(group.num_columns for group in row_groups) < len(play)


def test_auto_shred_preserves_all_scalar_values(spark, league):
    column_stats = loads.auto_shred_documents(spark, league).collect()
    valid_json_sql = f"SELECT {DOCUMENT_JSON_COLUMN} FROM staged_documents WHERE json_valid({DOCUMENT_JSON_COLUMN})"
    nodes = walk_json(
        [
            json.loads(text)
            for (text,) in connect_duckdb(league).sql(valid_json_sql).fetchall()
        ]
    )
    scalar_count = sum(
        json_type in ("string", "number", "boolean") for _, json_type in nodes
    )
    assert (
        sum(column.filled_rows + column.rescued_values for column in column_stats)
        == scalar_count
    )


def test_auto_shred_stores_dynamic_keys_in_unmapped_table(warehouse):
    ice_time_by_player = {str(n): n for n in range(4_999)} | {
        "4999": {"shifts": [None, ["x"]]}
    }
    append_rows(
        warehouse,
        "staged_documents",
        [staged(1, {"id": 7, "iceTime": ice_time_by_player})],
    )
    for _ in range(2):
        tables = read_auto_tables(warehouse)
    assert {name: df.collect() for name, df in tables.items()} == {"root": [(1, 7, {})]}
    expected = [(1, ["iceTime", str(n)], [], str(n)) for n in range(4_999)]
    expected.append((1, ["iceTime", "4999", "shifts", None, None], [1, 0], '"x"'))
    assert collect_sorted_rows(get_unmapped_table(warehouse).read()) == sorted(expected)


def test_auto_shred_maps_most_frequent_paths_and_stores_rest_as_unmapped(
    warehouse, monkeypatch
):
    monkeypatch.setattr(layouts, "MAX_PLACED_PATHS", 2)
    append_rows(
        warehouse,
        "staged_documents",
        [staged(1, {"id": 1, "a": [5]}), staged(2, {"id": 2})],
    )
    assert collect_sorted_rows(read_auto_tables(warehouse)["root"], "id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(get_unmapped_table(warehouse).read()) == [
        (1, ["a", None], [0], "5")
    ]
