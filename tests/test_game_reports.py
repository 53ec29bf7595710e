"""Hand-written cases for stale documents, missing pages, exports, game logs, form and manpower."""

import json
from datetime import date

from rinkhouse.analytics.form import pregame_form
from rinkhouse.analytics.game_logs import game_logs
from rinkhouse.analytics.manpower import time_and_goals_by_strength
from rinkhouse.loads.export import archive_documents
from rinkhouse.quality import paging
from rinkhouse.quality.freshness import find_stale_games
from rinkhouse.schemas import OWNER_TEAM_COLUMN, PLAY_TYPE_COLUMN, SCORER_COLUMN
from tests.support import (
    day,
    make_finished_game,
    create_table_df,
    make_response,
    get_row_groups,
    collect_sorted_rows,
    staged,
    append_rows,
)


def test_game_is_not_stale_with_document_staged_at_or_after_end(spark):
    games = create_table_df(
        spark,
        "games",
        [make_finished_game(n, 1, 0, update_dtm=day(9)) for n in (1, 2, 3, 4)],
    )
    endings = [{"game_id": n, "end_dtm": day(d)} for n, d in ((1, 2), (1, 5), (2, 5))]
    versions = [(1, 1, 9), (1, 4, 2), (1, 4, 1), (2, 1, 0), (2, 5, 0), (3, 8, 0)]
    documents = [
        staged(0, {"id": n, "plays": [None] * play_count}, day(d))
        for n, d, play_count in versions
    ]
    tables = create_table_df(spark, "game_endings", endings), create_table_df(
        spark, "staged_documents", documents
    )
    expected = [(1, day(5), True, day(4), 3, 2), (3, day(9), False, day(8), 1, 0)]
    assert collect_sorted_rows(find_stale_games(games, *tables)) == expected


def test_games_on_missing_pages_are_written_to_unseen_games(warehouse, monkeypatch):
    def make_page(retrieved_day, offset, *ids):
        response = make_response(0, day(retrieved_day), *({"id": n} for n in ids))
        return response | {"list_id": 1, "page_offset": offset, "list_total": 7}

    monkeypatch.setattr(paging, "IDS_PER_BUCKET", 2)
    pages = [
        make_page(1, 0, 10, 20, 30, 40, 50, 60, 70),
        make_page(2, 0, 10, 20),
        make_page(2, 4, 50, 65),
    ]
    append_rows(
        warehouse, "paged_game_feed", [*pages, make_page(2, 2) | {"body": None}]
    )
    assert collect_sorted_rows(paging.find_missing_pages(warehouse)) == [
        (1, day(2), 2, 2, 7, 1, 20, 50, 2),
        (1, day(2), 6, 1, 7, 0, 65, None, 1),
    ]
    assert collect_sorted_rows(warehouse.read("unseen_games")) == [
        (1, day(2), n) for n in (30, 40, 70)
    ]


def test_export_chunks_plays_in_order_and_quarantines_null_game_ids(warehouse):
    plays = [{"game_id": 1, "play_sort_order": order} for order in (None, 7, 7, 7, 3)]
    append_rows(warehouse, "play_by_play", [*plays, {"play_sort_order": 1}])
    append_rows(
        warehouse,
        "game_roster",
        [{"game_id": n, "player_last_name": 'Ó"}'} for n in (1, 2)],
    )
    archived = collect_sorted_rows(archive_documents(warehouse, plays_per_piece=2))
    roster_spots = [{"lastName": {"default": 'Ó"}'}}]
    assert [json.loads(row[-1]) for row in archived] == [
        {
            "id": 1,
            "plays": [{"sortOrder": 3}, {"sortOrder": 7}],
            "rosterSpots": roster_spots,
        },
        {"id": 1, "plays": [{"sortOrder": 7}, {"sortOrder": 7}], "rosterSpots": []},
        {"id": 1, "plays": [{}], "rosterSpots": []},
        {"id": 2, "plays": [], "rosterSpots": roster_spots},
    ]
    assert collect_sorted_rows(warehouse.read("document_archive")) == archived
    assert warehouse.quarantine("export/play_by_play").read().count() == 1


def test_archive_is_written_in_small_row_groups(warehouse):
    append_rows(warehouse, "play_by_play", [{"game_id": n} for n in range(3_000)])
    append_rows(warehouse, "game_roster", [{"game_id": 0}])
    row_group_sizes = [
        group.num_rows for group in get_row_groups(archive_documents(warehouse))
    ]
    assert sum(row_group_sizes) == 3_000 and max(row_group_sizes) <= 256


def test_export_of_exactly_one_chunk_preserves_order_and_duplicates(warehouse):
    plays = [{"game_id": 1, "play_sort_order": order} for order in (None, 7, 3, 7)]
    append_rows(warehouse, "play_by_play", plays)
    append_rows(warehouse, "game_roster", [{"game_id": 1}] * 2)
    ((*metadata, document_json),) = collect_sorted_rows(
        archive_documents(warehouse, plays_per_piece=4)
    )
    assert metadata == [1, day(1), 1, 4, 2]
    assert [play.get("sortOrder") for play in json.loads(document_json)["plays"]] == [
        3,
        7,
        7,
        None,
    ]


def test_revised_goal_is_credited_only_to_latest_scorer(spark):
    versions = [(1, 7), (2, 8), (2, 8)]
    plays = [
        {"game_id": 1, SCORER_COLUMN: player_id, "create_dtm": day(d)}
        for d, player_id in versions
    ]
    roster = create_table_df(
        spark, "game_roster", [{"game_id": 1, "player_id": 7, "team_id": 3}]
    )
    logs = game_logs(create_table_df(spark, "play_by_play", plays), roster)
    columns = (
        "player_id",
        "team_id",
        "dressed",
        "goals",
        "shot_attempts",
        "penalty_minutes",
    )
    assert collect_sorted_rows(logs, *columns) == [
        (7, 3, True, 0, 0, 0),
        (8, None, False, 1, 1, 0),
    ]


def test_pregame_form_uses_only_recent_games_from_earlier_dates(spark):
    results = [(1, 9, 0), (2, 1, 2), (2, 3, 0), (6, None, None)]
    games = [
        make_finished_game(n, *score, game_date=date(2024, 1, d))
        for n, (d, *score) in enumerate(results)
    ]
    form = pregame_form(create_table_df(spark, "games", games), recent_games=2).filter(
        "side = 'home'"
    )
    assert collect_sorted_rows(form.drop("team_id", "side", "game_date")) == [
        (0, 0, None, None, None, None),
        (1, 1, 1, 1.0, 9.0, 0.0),
        (2, 1, 1, 1.0, 9.0, 0.0),
        (3, 3, 4, 0.5, 2.0, 1.0),
    ]


def test_situation_lasts_until_next_play_in_same_period(spark):
    def make_play(order, period, clock, situation_code):
        time_fields = {"play_period_num": period, "play_time_in_period": clock}
        return {
            "game_id": 1,
            "play_sort_order": order,
            "play_situation_code": situation_code,
            **time_fields,
        }

    goal = make_play(2, 1, "01:00", 1451) | {
        PLAY_TYPE_COLUMN: "goal",
        OWNER_TEAM_COLUMN: 1,
    }
    plays = [make_play(1, 1, "00:30", 1451), goal, goal, make_play(3, 2, "05:00", 1551)]
    tables = create_table_df(spark, "play_by_play", plays), create_table_df(
        spark, "games", [make_finished_game(1, 1, 0)]
    )
    assert collect_sorted_rows(
        time_and_goals_by_strength(*tables).drop("season_id")
    ) == [
        (1, 5, 4, 30, 1, 0, 120.0, 0.0),
        (1, 5, 5, 0, 0, 0, None, None),
        (2, 4, 5, 30, 0, 1, 0.0, 120.0),
        (2, 5, 5, 0, 0, 0, None, None),
    ]
