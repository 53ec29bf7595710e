"""Tests for staging and merging the three list feeds. Malformed responses are synthetic."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, lit, to_json

from rinkhouse.loads import history, merges, snapshots
from tests.support import (
    day,
    create_table_df,
    get_physical_plan,
    make_response,
    collect_sorted_rows,
    stopped_at,
    append_rows,
)


def game(game_id, state_id, home_score=0):
    return {"id": game_id, "gameStateId": state_id, "homeScore": home_score}


def failed(response_id, retrieve_dtm, body="<html>busy</html>"):
    return {"response_id": response_id, "retrieve_dtm": retrieve_dtm, "body": body}


def pages(spark, *responses):
    return snapshots.parse_valid_pages(create_table_df(spark, "game_feed", responses))


@pytest.mark.parametrize("failed_retrievals", [0, 1, 5])
def test_get_latest_pages_returns_latest_valid_snapshot(spark, failed_retrievals):
    responses = [
        make_response(1, day(2), 1),
        make_response(2, day(2)),
        make_response(3, day(1), 1, 2),
    ]
    responses += [failed(4, day(2), '{"Data": []}'), failed(5, day(2), '{"data": {}}')]
    responses += [failed(10 + n, day(10 + n)) for n in range(failed_retrievals)]
    latest_df = snapshots.get_latest_pages(
        create_table_df(spark, "game_feed", responses)
    )
    assert collect_sorted_rows(latest_df, "response_id", "element_count") == [
        (1, 1),
        (2, 0),
    ]


def test_staging_replaces_games_and_appends_teams(spark, warehouse):
    def stage(*responses):
        responses_df = create_table_df(spark, "game_feed", responses)
        both_feeds_df = responses_df.withColumn(
            "feed", explode(lit(["games", "teams"]))
        )
        report_df = snapshots.stage_responses(warehouse, both_feeds_df)
        return [
            outcome
            for *_, outcome in collect_sorted_rows(
                report_df, "feed", "response_id", "outcome"
            )
        ]

    assert stage(make_response(1, day(2), "a")) == ["staged", "staged"]
    for _ in range(2):
        outcomes = stage(make_response(2, day(1), "late"), failed(3, day(3)))
        assert outcomes == ["replaced", "rejected", "staged", "rejected"]
    assert stage(make_response(4, day(4), "b")) == ["staged", "staged"]
    staged_games_df = warehouse.read("staged_games").select(
        "response_id", to_json("elements")
    )
    assert collect_sorted_rows(staged_games_df) == [(4, '["b"]')]
    assert collect_sorted_rows(warehouse.read("staged_teams"), "response_id") == [
        (1,),
        (2,),
        (4,),
    ]
    quarantined_rows = collect_sorted_rows(
        warehouse.quarantine("responses").read(), "feed", "body"
    )
    assert quarantined_rows == [
        ("games", "<html>busy</html>"),
        ("teams", "<html>busy</html>"),
    ]


@pytest.mark.parametrize(
    "others", [[None, 5], [{}, {}]], ids=["mixed elements", "only objects"]
)
def test_staged_pages_and_raw_responses_shred_to_same_rows(spark, warehouse, others):
    edge_case_fields = {"Id": "other", "": 1, "a.b": 2, "a b,=": 3}
    scores = [
        2.5,
        -2.5,
        "07",
        True,
        None,
        "n/a",
        [1],
        {"x": 1},
        1e30,
        2**63 - 1,
        "1e-999999999",
    ]
    elements = [
        game(n, 7, score) | edge_case_fields for n, score in enumerate(scores * 3)
    ]
    responses_df = create_table_df(
        spark,
        "game_feed",
        [make_response(n, day(1), *elements, *others) for n in (1, 2)],
    )
    snapshots.stage_responses(warehouse, responses_df.withColumn("feed", lit("games")))
    staged_df = snapshots.latest_staged_pages(warehouse, snapshots.GAMES)
    parsed_df = snapshots.parse_valid_pages(responses_df)
    shredded = [
        collect_sorted_rows(snapshots.shred_pages(df, snapshots.GAMES))
        for df in (staged_df, parsed_df)
    ]
    assert shredded[0] == shredded[1] and len(shredded[0]) == 70


def test_every_landed_file_is_staged_or_quarantined(warehouse, tmp_path):
    retrieval_dir = tmp_path / "landing area" / "teams" / "2024-01-02T00_00_00"
    retrieval_dir.mkdir(parents=True)
    for name, body in (
        ("1.json", '{"data": [1]}'),
        ("2.json", ""),
        ("page3.json", '{"data": []}'),
    ):
        (retrieval_dir / name).write_text(body)
    for _ in range(2):
        report = collect_sorted_rows(
            snapshots.stage_landed_files(warehouse, str(tmp_path / "landing area"))
        )
    assert [row[:5] for row in report] == [
        ("teams", 1, day(2), "staged", 1),
        ("teams", 2, day(2), "rejected", None),
        (None, None, None, "rejected", None),
    ]
    assert report[2][5].endswith("/page3.json")
    assert collect_sorted_rows(
        warehouse.quarantine("responses").read(), "response_id"
    ) == [(2,)]
    assert collect_sorted_rows(warehouse.quarantine("landed_files").read(), "body") == [
        ('{"data": []}',)
    ]


def test_incremental_staging_processes_late_arriving_responses(warehouse):
    for feed in snapshots.FEEDS:
        append_rows(warehouse, feed.responses, [make_response(1, day(5), {"id": 1})])
    snapshots.stage_new_retrievals(warehouse, warehouse)
    append_rows(
        warehouse,
        "season_feed",
        [make_response(2, day(1), {"id": 2}), failed(3, day(2))],
    )
    report_df = snapshots.stage_new_retrievals(warehouse, warehouse)
    assert collect_sorted_rows(report_df, "response_id", "outcome") == [
        (2, "staged"),
        (3, "rejected"),
    ]
    assert collect_sorted_rows(
        warehouse.quarantine("responses").read(), "response_id"
    ) == [(3,)]


def test_fetch_feed_assigns_one_timestamp_per_retrieval(warehouse):
    echo_transport = SimpleNamespace(
        send=lambda requests_df: requests_df.withColumn("body", col("url"))
    )
    for urls in (["a", "b"], ["c"]):
        snapshots.fetch_feed(warehouse, snapshots.TEAMS, urls, echo_transport)
    first, second, third = collect_sorted_rows(warehouse.read("team_feed"))
    assert [row[:2] for row in (first, second, third)] == [(1, "a"), (2, "b"), (3, "c")]
    assert first[2] == second[2] < third[2]


def test_merge_games_upserts_on_state_change(spark, warehouse):
    states = {1: 1, 2: 7, 4: 7, 5: None, 6: 1}
    existing_rows = [
        {"game_id": n, "game_state_id": s, "home_score": 0} for n, s in states.items()
    ]
    append_rows(warehouse, "games", existing_rows)
    elements = [
        game(1, 7, None),
        game(2, 7, 3),
        game(3, 7, 1),
        game("3", 7, 1),
        game(5, None, 1),
    ]
    elements += [game(6, 7, 1), game(6, 7, 2), game(None, 7), None]
    snapshot_df = pages(spark, make_response(1, day(2), *elements))

    merged_df = merges.merge_games(warehouse, snapshot_df)
    assert collect_sorted_rows(
        merged_df, "game_id", "action", "home_score", "create_dtm", "update_dtm"
    ) == [
        (1, "updated", None, day(1), day(2)),
        (2, "kept", 0, day(1), day(1)),
        (3, "inserted", 1, day(2), day(2)),
        (4, "kept", 0, day(1), day(1)),
        (5, "updated", 1, day(1), day(2)),
        (6, "kept", 0, day(1), day(1)),
    ]
    quarantined_rows = collect_sorted_rows(
        warehouse.quarantine("games").read(), "game_id", "reason"
    )
    assert quarantined_rows == [(6, "conflict")] * 2 + [(None, "no_key")] * 2
    written_rows = collect_sorted_rows(warehouse.read("games"))
    assert written_rows == collect_sorted_rows(merged_df.drop("action"))
    assert "Join" not in get_physical_plan(merged_df)
    merges.merge_games(warehouse, snapshot_df)
    assert collect_sorted_rows(warehouse.read("games")) == written_rows


def test_merge_seasons_upserts_until_season_is_closed(spark, warehouse):
    cases = {
        "in progress": (day(20), day(1), "updated"),
        "first load after the end": (day(5), day(1), "updated"),
        "closed": (day(5), day(6), "kept"),
        "on the boundary": (day(10), day(10), "kept"),
        "stale snapshot": (day(15), day(16), "updated"),
        "no end": (None, day(6), "updated"),
    }
    existing_rows = (
        {"season_id": n, "season_end_dtm": end_dtm, "update_dtm": update_dtm}
        for n, (end_dtm, update_dtm, _) in enumerate(cases.values())
    )
    append_rows(warehouse, "seasons", existing_rows)
    elements = ({"id": n, "endDate": "2030-01-01"} for n in range(len(cases) + 1))
    merged_df = merges.merge_seasons(
        warehouse, pages(spark, make_response(1, day(10), *elements))
    )
    actions = [
        action for _, action in collect_sorted_rows(merged_df, "season_id", "action")
    ]
    assert actions == [action for *_, action in cases.values()] + ["inserted"]


def test_reload_teams_overwrites_existing_rows(spark, warehouse):
    append_rows(warehouse, "teams", [{"team_id": 1}, {"team_id": 2}])
    merges.reload_teams(
        warehouse, pages(spark, make_response(1, day(3), {"id": 2}, {"id": 2}, {}))
    )
    expected = [(2, day(3)), (2, day(3)), (None, day(3))]
    assert (
        collect_sorted_rows(warehouse.read("teams"), "team_id", "create_dtm")
        == expected
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before a write", "after a write"]
)
def test_interrupted_replay_applies_each_snapshot_exactly_once(spark, warehouse, after):
    closed_season = {"season_id": 1, "season_end_dtm": day(10), "update_dtm": day(11)}
    append_rows(warehouse, "seasons", [closed_season])
    pending_pages_df = pages(
        spark,
        make_response(
            1, day(15), {"id": 1, "endDate": "2024-01-12", "numberOfGames": 2}
        ),
        make_response(
            2,
            day(25),
            {"id": 1, "endDate": "2024-01-30", "numberOfGames": 3},
            {"id": 2},
        ),
        make_response(
            3, day(5), {"id": 1, "endDate": "2024-01-20", "numberOfGames": 1}
        ),
    )
    with stopped_at("seasons", write=2, after=after):
        merges.replay_seasons(warehouse, pending_pages_df, snapshots_per_write=1)
    for _ in range(2):
        replayed_df = merges.replay_seasons(warehouse, pending_pages_df)
        assert collect_sorted_rows(
            replayed_df, "season_id", "num_of_games", "update_dtm", "writes"
        ) == [
            (1, 2, day(15), 2),
            (2, None, day(25), 1),
        ]


def test_diff_snapshots_marks_all_games_removed_on_empty_snapshot(spark):
    pages_df = pages(
        spark,
        make_response(1, day(5), game(1, 7, 2)),
        make_response(2, day(1), game(1, 1)),
        make_response(3, day(2)),
        failed(4, day(3)),
        make_response(5, day(4), game(1, 1)),
    )
    assert collect_sorted_rows(history.diff_snapshots(pages_df)) == [
        (1, day(2), day(1), "removed", None),
        (1, day(4), day(2), "added", None),
        (1, day(5), day(4), "changed", "game_state_id,home_score"),
    ]


def test_recurring_state_starts_new_interval(spark):
    states = [None, None, 3, 3, None]
    pages_df = pages(
        spark,
        *(make_response(n, day(n), game(1, s, n)) for n, s in enumerate(states, 1))
    )
    intervals_df = history.build_state_intervals(pages_df).drop(
        "game_id", "visiting_score"
    )
    assert collect_sorted_rows(intervals_df) == [
        (day(1), day(3), None, 1, 2),
        (day(3), day(5), 3, 3, 2),
        (day(5), None, None, 5, 1),
    ]


def test_detects_subsecond_correction_despite_identical_formatted_values(spark):
    start_dtm = datetime(2024, 1, 1, 19)
    games_df = create_table_df(
        spark,
        "games",
        [{"game_id": 1, "game_state_id": 7, "eastern_start_dtm": start_dtm}],
    )
    element = {"id": 1, "gameStateId": 7, "easternStartTime": "2024-01-01T19:00:00.5"}
    corrections_df = history.find_missed_corrections(
        pages(spark, make_response(1, day(2), element)), games_df
    )
    assert collect_sorted_rows(corrections_df) == [
        (1, "eastern_start_dtm", str(start_dtm), str(start_dtm))
    ]
