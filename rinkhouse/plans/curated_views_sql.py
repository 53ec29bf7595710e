"""DuckDB reference queries for the curated views."""

from rinkhouse.plans.shared_sql import (
    DOCUMENT_CTES,
    ELIGIBLE_CONDITION,
    batch_plan_sql,
    counter_ctes,
    percent,
)

_PLAY_KEY = "game_id, play_sort_order, play_event_id"
_SCORE_COLUMNS = (
    f"{_PLAY_KEY}, h AS play_detail_home_score, a AS play_detail_away_score"
)

FINISHED_GAMES = "SELECT * FROM games WHERE game_type IN (2, 3) AND game_state_id = 7"

ELIGIBLE_GAMES = (
    f"SELECT game_id, season_id, game_type FROM games WHERE {ELIGIBLE_CONDITION}"
)

REFETCH_PLAN = batch_plan_sql(f"({ELIGIBLE_GAMES})")

BACKLOG_BY_SEASON = f"""
WITH {DOCUMENT_CTES}
SELECT season_id, count(*) AS pending_games, (SELECT count(*) FROM pending) AS all_pending_games
FROM pending GROUP BY season_id"""

LOADED_GAME_IDS = f"""
WITH {DOCUMENT_CTES}
SELECT game_id, 'staged' AS layer FROM docs UNION ALL SELECT game_id, 'curated' FROM play_by_play"""

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in (
        "games",
        "teams",
        "seasons",
        "staged_documents",
        "play_by_play",
        "game_roster",
    )
)

GAME_SCHEDULE = """
SELECT game_id, eastern_start_dtm AS start_dtm, home_team_id, visiting_team_id AS away_team_id
FROM games"""

GAMES_LATEST_FIRST = """
SELECT season_id, game_date, game_id FROM games
ORDER BY season_id NULLS LAST, game_date DESC NULLS FIRST, game_id"""

GAME_RESULTS = """
SELECT game_id, if(game_state_id <> 7, 'unfinished',
    coalesce(['visiting', 'tie', 'home'][sign(home_score - visiting_score) + 2], 'unknown')
) AS result
FROM games"""

GAME_WINNERS = """
SELECT game_id, home_team_id AS team_id FROM games WHERE home_score > visiting_score
UNION ALL SELECT game_id, visiting_team_id FROM games WHERE home_score < visiting_score"""

GAME_MARGINS = """
SELECT game_id, home_score - visiting_score AS home_lead, abs(home_lead) AS margin,
       margin = 1 AS is_one_goal_game
FROM games"""

GAME_HIGHLIGHTS = """
SELECT game_id, is_decided AND least(home_score, visiting_score) = 0 AS is_shutout,
       is_decided AND period > 3 AS is_overtime_win
FROM (SELECT *, (home_score <> visiting_score) IS TRUE AS is_decided FROM games)"""

HOME_WINS_BY_SEASON = f"""
SELECT season_id, count(*) FILTER (home_score > visiting_score) AS home_wins,
       count(*) - home_wins AS other_games
FROM games WHERE {ELIGIBLE_CONDITION} GROUP BY season_id"""

ALL_PLAYS = "SELECT * FROM play_by_play"

DATED_PLAYS = f"""
SELECT {_PLAY_KEY}, play_type_description_key, season_id, game_date
FROM play_by_play JOIN games USING (game_id)"""

CREATE_GOAL_TABLE = f"""
SELECT {_PLAY_KEY}, play_detail_event_owner_team_id, play_detail_scoring_player_id,
       play_detail_home_score, play_detail_away_score
FROM play_by_play WHERE play_type_description_key = 'goal'"""

SHOOTING_PERCENTAGES = f"""
SELECT play_detail_event_owner_team_id AS team_id,
       count(*) FILTER (play_type_description_key = 'goal') AS goals, count(*) AS shots,
       {percent("goals", "shots")} AS shooting_pct
FROM play_by_play WHERE play_type_description_key IN ('goal', 'shot-on-goal') GROUP BY team_id"""

RUNNING_SCORES = f"""
SELECT {_PLAY_KEY}, play_detail_home_score, play_detail_away_score FROM play_by_play
WHERE coalesce(play_detail_home_score, play_detail_away_score) IS NOT NULL"""

PREVIOUS_SCORES = f"""
WITH {counter_ctes("score")}
SELECT {_SCORE_COLUMNS}, h0 AS previous_play_detail_home_score, a0 AS previous_play_detail_away_score
FROM steps"""

SCORE_RISES = f"""
WITH {counter_ctes("score")}
SELECT {_SCORE_COLUMNS}, h_rose::INT AS home_scored, a_rose::INT AS visiting_scored FROM steps"""

FIRST_ARRIVALS = f"""
WITH {counter_ctes("score")}
SELECT {_PLAY_KEY}, scored_point, won::INT AS scored_and_won FROM arrivals"""
