"""Validate iterative, approximate and ML results against exact values or held-out outcomes."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, regexp_replace, when

from rinkhouse.analytics import models, sketches
from rinkhouse.plans import analytics, quality
from rinkhouse.schemas import COORDINATE_COLUMNS, PLAY_TYPE_COLUMN
from rinkhouse.warehouse import read_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_finished_game,
    create_table_df,
    goals,
    collect_sorted_rows,
)

PLAY_KEY_SQL = "game_id, play_sort_order, play_event_id"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def supplied(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(params=["sf0.01", "sf0.1", "crowded"])
def data_dir(request, data_root, crowded_tables):
    return (
        crowded_tables if request.param == "crowded" else str(data_root / request.param)
    )


def run_duckdb_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_column_profile(spark, data_dir):
    profile = quality.approx_play_column_profile(spark, data_dir).collect()
    assert len(profile) == 47
    for name, non_null_count, null_count, approx_distinct in profile:
        count_exprs = f"count({name}), count(*) - count({name}), count(DISTINCT {name})"
        [exact_counts] = run_duckdb_query(
            data_dir, f"SELECT {count_exprs} FROM play_by_play"
        )
        assert (non_null_count, null_count, approx_distinct) == (
            *exact_counts[:2],
            approx_count(exact_counts[2]),
        )


def test_column_profile_counts_empty_strings_but_not_nulls_as_values(spark):
    df = spark.sql(
        "SELECT explode(array('', ' ', 'a', 'A', NULL)) AS text, int(NULL) AS none"
    )
    assert collect_sorted_rows(sketches.profile_columns(df)) == [
        ("none", 0, 5, 0),
        ("text", 4, 1, 4),
    ]


def test_distinct_players(spark, data_dir):
    exact_rows = run_duckdb_query(
        data_dir,
        """SELECT ['season_team', 'season', NULL, 'all'][grouping(season_id, team_id) + 1],
                  season_id, team_id, count(*), count(DISTINCT player_id)
        FROM game_roster JOIN games USING (game_id)
        WHERE player_id + team_id + season_id IS NOT NULL
        GROUP BY ROLLUP (season_id, team_id) ORDER BY ALL""",
    )
    expected = [(*row[:-1], approx_count(row[-1])) for row in exact_rows]
    assert (
        collect_sorted_rows(analytics.approx_distinct_players(spark, data_dir))
        == expected
    )


def test_goal_time_quantiles(spark, data_dir):
    sql = f"""SELECT goal_number, list(moment ORDER BY moment) FROM (
        SELECT DISTINCT {PLAY_KEY_SQL}, play_detail_home_score + play_detail_away_score AS goal_number,
               (play_period_num - 1) * 1200 + try_cast(play_time_in_period[1:2] AS INT) * 60
               + try_cast(play_time_in_period[4:5] AS INT) AS moment
        FROM play_by_play WHERE game_id + goal_number + moment IS NOT NULL
        AND play_period_type IS DISTINCT FROM 'SO'
        AND play_time_in_period ~ '[0-9]{{2}}:[0-5][0-9]')
        GROUP BY goal_number"""
    goal_times = dict(run_duckdb_query(data_dir, sql))
    result = analytics.approx_goal_time_quantiles(spark, data_dir).collect()
    assert {row.goal_number: row.goals for row in result} == {
        n: len(t) for n, t in goal_times.items()
    }
    for goal_number, goal_count, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in goal_times[goal_number]
            assert (
                bisect_left(goal_times[goal_number], estimate) / goal_count
                <= quantile + 0.01
            )
            assert (
                bisect_right(goal_times[goal_number], estimate) / goal_count
                >= quantile - 0.01
            )


def test_team_strengths_match_dense_newton_solution(spark, data_dir):
    ratings = analytics.team_strength_ratings(spark, data_dir).collect()
    team_index = {(row.season_id, row.team_id): n for n, row in enumerate(ratings)}
    games = run_duckdb_query(
        data_dir,
        """SELECT season_id, home_team_id, visiting_team_id,
                  (sign(home_score - visiting_score) + 1) / 2 AS credit
        FROM games WHERE game_type IN (2, 3) AND game_state_id = 7
        AND home_team_id <> visiting_team_id AND season_id + credit IS NOT NULL""",
    )
    matchups = np.zeros((len(games), len(team_index)))
    home_credit = np.array([game[3] for game in games])
    for row, (season, home, visiting, _) in zip(matchups, games):
        row[team_index[season, home]], row[team_index[season, visiting]] = 1, -1
    assert [row.games_played for row in ratings] == list(np.abs(matchups).sum(axis=0))
    wins = home_credit @ (matchups > 0) + (1 - home_credit) @ (matchups < 0)
    assert [row.win_credit for row in ratings] == list(wins)

    prior_games = np.eye(len(team_index))
    design = np.vstack([matchups, prior_games, prior_games])
    outcome = np.r_[home_credit, np.repeat([0, 1], len(team_index))]
    log_strengths = np.zeros(len(team_index))
    for _ in range(15):
        win_prob = 1 / (1 + np.exp(-design @ log_strengths))
        hessian = design.T * (win_prob * (1 - win_prob)) @ design
        log_strengths += np.linalg.solve(hessian, design.T @ (outcome - win_prob))
    assert [row.strength for row in ratings] == pytest.approx(
        np.exp(log_strengths), rel=1e-4
    )


def test_assist_pagerank_matches_power_iteration(spark, data_dir):
    edges = run_duckdb_query(
        data_dir,
        f"""SELECT scorer, helper FROM (
            SELECT DISTINCT {PLAY_KEY_SQL}, play_detail_scoring_player_id AS scorer,
                   unnest([play_detail_assist1_player_id, play_detail_assist2_player_id]) AS helper
            FROM play_by_play WHERE game_id IS NOT NULL AND {PLAY_TYPE_COLUMN} = 'goal')
        WHERE scorer <> helper""",
    )
    ids, node_indices = np.unique(edges, return_inverse=True)
    scorers, assisters = node_indices.reshape(-1, 2).T
    out_degree = np.bincount(scorers, minlength=len(ids))
    rank = np.full(len(ids), 1 / len(ids))
    for _ in range(300):
        contributions = np.bincount(
            assisters, rank[scorers] / out_degree[scorers], len(ids)
        )
        rank = 0.15 / len(ids) + 0.85 * (
            contributions + rank[out_degree == 0].sum() / len(ids)
        )

    players, assists, influence = zip(
        *collect_sorted_rows(analytics.assist_network_rank(spark, data_dir))
    )
    assert (players, assists) == (
        tuple(ids),
        tuple(np.bincount(assisters, minlength=len(ids))),
    )
    assert influence == pytest.approx(rank, rel=1e-3)
    assert sum(influence) == pytest.approx(1)


def test_teammate_distances_match_in_memory_bfs(spark, data_dir):
    rows = run_duckdb_query(
        data_dir,
        """SELECT player_id, (game_id, team_id) FROM game_roster
        WHERE player_id + game_id + team_id IS NOT NULL""",
    )
    game_counts = Counter(
        player for player, _ in {(player, lineup[0]) for player, lineup in rows}
    )
    origin = min(game_counts, key=lambda player: (-game_counts[player], player))
    distances, frontier, depth = {}, {origin}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        lineups = {lineup for player, lineup in rows if player in frontier}
        frontier = {
            player for player, lineup in rows if lineup in lineups
        } - distances.keys()
        depth += 1
    expected = [
        (player, game_counts[player], origin, distances.get(player))
        for player in sorted(game_counts)
    ]
    assert (
        collect_sorted_rows(analytics.teammate_separation(spark, data_dir)) == expected
    )


def test_win_probability_on_held_out_games(spark, supplied):
    result_df = analytics.win_probability_model(spark, supplied)
    game_states_sql = """SELECT DISTINCT game_id, play_period_num, play_time_in_period,
            play_detail_home_score, play_detail_away_score,
            (home_score > visiting_score)::INT AS home_won
        FROM play_by_play JOIN games USING (game_id) WHERE game_id % 3 = 0 AND game_state_id = 7
        AND home_won + play_detail_home_score + play_detail_away_score IS NOT NULL"""
    assert_matches_sql(
        result_df.drop("home_win_probability"), game_states_sql, supplied
    )
    predictions = result_df.toPandas()
    assert predictions.home_win_probability.between(0, 1).all()
    squared_errors = (predictions.home_win_probability - predictions.home_won) ** 2
    assert squared_errors.groupby(predictions.game_id).mean().mean() <= 0.21


def test_expected_goals_on_held_out_games(spark, supplied):
    result_df = analytics.expected_goals_model(spark, supplied)
    attempts_sql = f"""SELECT DISTINCT {PLAY_KEY_SQL}, play_detail_x_coordinate, play_detail_y_coordinate,
            play_detail_shot_type, ({PLAY_TYPE_COLUMN} = 'goal')::INT AS is_goal
        FROM play_by_play WHERE {PLAY_TYPE_COLUMN} IN ('goal', 'shot-on-goal', 'missed-shot')
        AND game_id % 3 = 0 AND play_detail_x_coordinate + play_detail_y_coordinate IS NOT NULL"""
    assert_matches_sql(result_df.drop("goal_probability"), attempts_sql, supplied)
    predictions = result_df.toPandas()
    probabilities = predictions.goal_probability
    is_goal = predictions.is_goal == 1
    assert probabilities.between(0, 1).all()
    roc_auc = (probabilities.rank()[is_goal].mean() - (is_goal.sum() + 1) / 2) / (
        ~is_goal
    ).sum()
    assert roc_auc >= 0.70
    assert probabilities.sum() == pytest.approx(is_goal.sum(), rel=0.3)


def test_win_probability_favors_leading_team_despite_invalid_clock_values(spark):
    clocks = [
        (3, "19:00"),
        (None, None),
        (2, "--:--"),
        (-(2**63), "00:00"),
        (2**63 - 1, ""),
    ]
    games, plays = [], []
    for game_id in range(30):
        score = (2, 0) if game_id % 2 else (0, 10**15)
        period, clock = clocks[game_id % 5]
        games.append(make_finished_game(game_id, *score))
        [play] = goals(game_id, score)
        plays.append(play | {"play_period_num": period, "play_time_in_period": clock})
    input_dfs = create_table_df(spark, "play_by_play", plays), create_table_df(
        spark, "games", games
    )
    predictions = models.predict_win_probabilities(*input_dfs).collect()
    assert len(predictions) == 10
    assert all(
        abs(row.home_win_probability - row.home_won) < 0.5 for row in predictions
    )


def test_expected_goals_decrease_with_distance_regardless_of_shot_type(spark):
    def make_shot(game_id, x, play_type, shot_type="wrist"):
        coordinates = dict(zip(COORDINATE_COLUMNS, (x, 0)))
        return {
            "game_id": game_id,
            PLAY_TYPE_COLUMN: play_type,
            "play_detail_shot_type": shot_type,
            **coordinates,
        }

    train_game_ids = [n for n in range(30) if n % 3]
    plays = [make_shot(n, 85, "goal") for n in train_game_ids] + [
        make_shot(n, -30, "missed-shot") for n in train_game_ids
    ]
    for shot_type in (" Wrist", "unheard of", None):
        plays += [
            make_shot(0, -85, "goal", shot_type),
            make_shot(0, 30, "missed-shot", shot_type),
        ]
    predictions = models.predict_goal_probabilities(
        create_table_df(spark, "play_by_play", plays)
    ).collect()
    assert len(predictions) == 6
    assert all(abs(row.goal_probability - row.is_goal) < 0.5 for row in predictions)


def test_expected_goals_distinguish_forty_shot_types(spark):
    def make_shot(game_id, shot_type, event_id):
        outcome = {PLAY_TYPE_COLUMN: "goal" if event_id < shot_type else "missed-shot"}
        fields = {
            "play_sort_order": shot_type,
            "play_event_id": event_id,
            **dict.fromkeys(COORDINATE_COLUMNS, 5),
        }
        return {
            "game_id": game_id,
            "play_detail_shot_type": f"type {shot_type}",
            **outcome,
            **fields,
        }

    train_rows = [
        make_shot(1, shot_type, event_id)
        for shot_type in range(40)
        for event_id in range(50)
    ]
    plays_df = create_table_df(
        spark,
        "play_by_play",
        train_rows + [make_shot(3, shot_type, 0) for shot_type in range(40)],
    )
    predictions = collect_sorted_rows(
        models.predict_goal_probabilities(plays_df),
        "play_sort_order",
        "goal_probability",
    )
    assert (
        len(predictions) == 40
        and (np.diff([probability for _, probability in predictions]) > 0).all()
    )


def test_held_out_labels_do_not_leak_into_models(spark, league):
    plays_df, games_df = read_tables(spark, league, "play_by_play", "games")

    def replace_held_out_values(df, column, value):
        return df.withColumn(
            column, when(models.is_held_out(), value).otherwise(col(column))
        )

    def collect_probabilities(predictions_df):
        return sorted({round(row[-1], 6) for row in predictions_df.collect()})

    home_losses_df = replace_held_out_values(
        games_df, "visiting_score", col("visiting_score") + 99
    )
    no_goals_df = replace_held_out_values(
        plays_df,
        PLAY_TYPE_COLUMN,
        regexp_replace(PLAY_TYPE_COLUMN, "^goal", "missed-shot"),
    )
    expected = collect_probabilities(
        models.predict_win_probabilities(plays_df, games_df)
    )
    assert collect_probabilities(
        models.predict_win_probabilities(plays_df, home_losses_df)
    ) == pytest.approx(expected, abs=1e-5)
    expected = collect_probabilities(models.predict_goal_probabilities(plays_df))
    assert collect_probabilities(
        models.predict_goal_probabilities(no_goals_df)
    ) == pytest.approx(expected, abs=1e-5)


def test_style_clusters_explain_most_of_the_variance(spark, data_dir):
    result_df = analytics.player_style_clusters(spark, data_dir)
    roles = models.STYLE_FEATURE_COLUMNS
    share_exprs = ", ".join(f"avg((role = '{name}')::INT) AS {name}" for name in roles)
    sql = f"""SELECT player_id, count(*) AS actions, {share_exprs}
        FROM (SELECT DISTINCT {PLAY_KEY_SQL}, unnest({list(roles)}) AS role,
                     unnest([{", ".join(roles.values())}]) AS player_id FROM play_by_play)
        WHERE game_id + player_id IS NOT NULL GROUP BY player_id HAVING actions >= 5"""
    assert_matches_sql(result_df.drop("style"), sql, data_dir)

    players = result_df.toPandas()
    features = players[list(roles)]
    cluster_labels = players["style"]
    assert set(cluster_labels) == {0, 1, 2, 3}
    assert players.groupby(list(roles))["style"].nunique().max() == 1
    within_cluster_sse = (
        ((features - features.groupby(cluster_labels).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert within_cluster_sse <= 0.4 * ((features - features.mean()) ** 2).sum().sum()
