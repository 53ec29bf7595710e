"""Unit tests for the analytics, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from rinkhouse.analytics import first_to_n, leads, play_stats, players, teams
from rinkhouse.quality import scores
from rinkhouse.schemas import (
    ASSIST_COLUMNS,
    OWNER_TEAM_COLUMN,
    PLAY_TYPE_COLUMN,
    SCORER_COLUMN,
    SCORES,
)
from tests.support import (
    day,
    make_finished_game,
    create_table_df,
    goals,
    collect_sorted_rows,
)


def tables(spark, plays, games):
    return create_table_df(spark, "play_by_play", reversed(plays)), create_table_df(
        spark, "games", games
    )


def play(kind, team_id, order=None, **overrides):
    return {
        "game_id": 1,
        PLAY_TYPE_COLUMN: kind,
        OWNER_TEAM_COLUMN: team_id,
        "play_sort_order": order,
        **overrides,
    }


def test_first_to_n(spark):
    plays = goals(1, (1, 0), (1, 1), (None, None), (1, 2), (2, 2), (3, 2))
    plays += goals(2, (0, 1), (0, 2)) * 2 + goals(3, (1, 0), (1, 1))
    plays += goals(4, (1, 0)) + goals(None, (1, 0))
    games = [
        make_finished_game(1, 3, 2),
        make_finished_game(2, 0, 2),
        make_finished_game(3, 1, 1),
    ]
    rates_df = first_to_n.win_rates(*tables(spark, plays, games))
    assert rates_df.collect() == [(1, 2, 1, 66.6667), (2, 1, 1, 50.0), (3, 1, 0, 100.0)]


@pytest.mark.parametrize(
    ("running_scores", "points_won"),
    [
        pytest.param([(1, None), (1, 1), (2, 1)], [2], id="a null score hides a goal"),
        pytest.param([(2, 1)], [1], id="both rise, and the visitors' point is taken"),
        pytest.param(
            [(1, 0), (1, 0), (3, 0)], [1, 3], id="a skipped point is not filled in"
        ),
    ],
)
def test_first_to_n_on_irregular_scores(spark, running_scores, points_won):
    rates_df = first_to_n.win_rates(
        *tables(spark, goals(1, *running_scores), [make_finished_game(1, 3, 1)])
    )
    assert rates_df.collect() == [(point, 1, 0, 100.0) for point in points_won]


def test_duplicate_goals_are_counted_once(spark):
    events_df = first_to_n.scoring_events(
        *tables(spark, goals(1, (0, 1)) * 3, [make_finished_game(1, 0, 1)])
    )
    flags = collect_sorted_rows(
        events_df, "visiting_scored", "scored_point", "scored_first_and_won"
    )
    assert flags == [(0, 0, 0), (0, 0, 0), (1, 1, 1)]


def test_lead_changes_ignore_tied_scores(spark):
    plays = goals(1, (0, 1), (0, 2), (2, 2), (2, 3), (3, 3), (4, 3)) + goals(2, (1, 1))
    summary_df = leads.lead_changes(
        *tables(
            spark, plays, [make_finished_game(1, 4, 3), make_finished_game(2, 1, 1)]
        )
    )
    assert collect_sorted_rows(summary_df) == [
        (1, 1, 1, 2, "home", 2),
        (2, 0, 0, 0, None, None),
    ]


def test_score_reconciliation_allows_exactly_one_extra_goal_for_shootout(spark):
    final_scores = [(2, 2), (2, 3), (2, 4), (None, 2), (3, 2)]
    games = [make_finished_game(n, *score) for n, score in enumerate(final_scores)]
    plays = [
        goals(n, (2, 2))[0] | {"period_type": "OT" if n == 4 else "SO"}
        for n in range(5)
    ]
    statuses = [
        row[-1]
        for row in collect_sorted_rows(
            scores.reconcile_scores(*tables(spark, plays, games))
        )
    ]
    assert statuses == ["match", "shootout", "mismatch", "no_final", "mismatch"]


def test_shots_by_lead_uses_score_before_the_goal(spark):
    plays = [
        play("goal", 1, 10, **dict(zip(SCORES, (1, 0)))),
        play("missed-shot", 2, 10),
    ]
    plays += [play("blocked-shot", 2, 11)] * 2 + [play("goal", 9, 12), play("goal", 2)]
    result_df = play_stats.shots_by_lead(
        *tables(spark, plays, [make_finished_game(1, 1, 0)])
    )
    assert collect_sorted_rows(result_df) == [
        (1, 0, 1, 1, 1.0),
        (2, -1, 1, 0, 0.0),
        (2, 0, 1, 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("scorers", "period", "clock", "conceded"),
    [
        ([2], 1, "19:00", 0),
        ([2], 1, "19:01", 1),
        ([2], 2, "01:00", 1),
        ([2], 2, "01:01", 0),
        ([1], 1, "19:30", 0),
        ([1, 2], 1, "19:30", 1),
    ],
)
def test_penalty_window_spans_two_minutes_across_periods(
    spark, scorers, period, clock, conceded
):
    minor_penalty = {
        "play_period_num": 1,
        "play_time_in_period": "19:00",
        "play_detail_duration": 2,
    }
    plays = [play("penalty", 1, **minor_penalty)]
    plays += [
        play("goal", n, play_period_num=period, play_time_in_period=clock)
        for n in scorers
    ]
    result_df = play_stats.penalty_kills(
        *tables(spark, plays, [make_finished_game(1, 0, 1)])
    )
    assert result_df.collect() == [(1, 1, 1, conceded, 1 - conceded)]


def test_overtime_loss_point_depends_on_season_rules(spark):
    games_df = create_table_df(
        spark,
        "games",
        [make_finished_game(n, 2, 1, season_id=n, period=4) for n in (0, 1, 2)],
    )
    season_rules = [{"season_id": n, "point_for_ot_loss_in_us": n} for n in (0, 1)]
    seasons_df = create_table_df(spark, "seasons", season_rules)
    standings = collect_sorted_rows(
        teams.compute_standings(games_df, seasons_df),
        "season_id",
        "team_id",
        "losses",
        "points",
    )
    assert standings == [(0, 1, 0, 2), (0, 2, 1, 0), (1, 1, 0, 2), (1, 2, 0, 1)]


def test_win_streaks_report_earliest_longest_streak(spark):
    margins = enumerate([1, 0, 1, 1, 0, 1, 1], 1)
    games = [
        make_finished_game(9 - n, margin, 0, game_date=date(2024, 1, n))
        for n, margin in margins
    ]
    streaks_df = teams.win_streaks(create_table_df(spark, "games", games))
    assert collect_sorted_rows(streaks_df) == [
        (1, 1, 3, 2, 6, 5),
        (1, 2, 0, 0, None, None),
    ]


def test_scoring_leaders_use_latest_version_of_each_goal(spark):
    def make_goal(order, created_day, scorer_id, *assist_ids):
        credited_players = dict(
            zip((SCORER_COLUMN, *ASSIST_COLUMNS), (scorer_id, *assist_ids))
        )
        return play("goal", 1, order, create_dtm=day(created_day), **credited_players)

    plays = [
        make_goal(1, 1, 7, 8),
        make_goal(1, 2, 8, 9, 9),
        make_goal(2, 1, 7),
        make_goal(2, 2, None),
    ]
    roster_rows = [
        {"player_id": 8, "player_last_name": name} for name in ("b", "b", "B", "c", "c")
    ]
    roster_df = create_table_df(spark, "game_roster", roster_rows)
    leaders_df = players.scoring_leaders(
        *tables(spark, plays, [make_finished_game(1, 2, 0)]), roster_df
    )
    assert collect_sorted_rows(leaders_df) == [
        (1, 8, "b", 1, 0, 1, 1),
        (1, 9, None, 0, 1, 1, 2),
    ]
