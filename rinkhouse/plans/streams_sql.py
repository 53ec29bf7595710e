"""DuckDB SQL equivalents of the streaming plans' final results."""

from rinkhouse.plans.analytics_sql import FIRST_TO_N_WIN_RATE
from rinkhouse.plans.shared_sql import GAME_FEED_CTES, REPLIES_CTE, SHREDDED_CTES

STREAM_MERGE_GAMES = f"""
WITH {GAME_FEED_CTES},
versions AS (SELECT *, false AS is_new FROM games UNION ALL SELECT *, true FROM game_sightings),
writes AS (
    SELECT * REPLACE (first_value(create_dtm) OVER in_turn AS create_dtm) FROM versions
    WINDOW in_turn AS (PARTITION BY game_id ORDER BY is_new, update_dtm)
    QUALIFY (game_state_id = lag(game_state_id) OVER in_turn) IS NOT TRUE)
SELECT * EXCLUDE (is_new) FROM writes
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY is_new DESC, update_dtm DESC) = 1"""

STREAM_SHRED_DOCUMENTS = f"""
WITH {SHREDDED_CTES},
plays AS (
    SELECT game_id, count(*) AS play_rows, max(play_sort_order) AS max_sort_order,
           count(coalesce(play_detail_home_score, play_detail_away_score)) AS scored_rows
    FROM shredded_plays GROUP BY game_id),
spots AS (
    SELECT game_id, count(*) AS roster_rows, count(DISTINCT player_id) AS player_count
    FROM shredded_spots GROUP BY game_id)
SELECT coalesce(p.game_id, s.game_id) AS game_id, coalesce(play_rows, 0) AS play_rows,
       coalesce(roster_rows, 0) AS roster_rows, coalesce(scored_rows, 0) AS scored_rows,
       max_sort_order, coalesce(player_count, 0) AS player_count
FROM plays p FULL JOIN spots s ON p.game_id IS NOT DISTINCT FROM s.game_id"""

STREAM_FIRST_TO_N = FIRST_TO_N_WIN_RATE

STREAM_SCOREBOARD = """
WITH plays AS (
    SELECT game_id, play_sort_order AS place, play_event_id AS event, play_period_num AS period,
           [play_detail_home_score, play_detail_away_score] AS score,
           [play_detail_home_shots_on_goal, play_detail_away_shots_on_goal] AS shots
    FROM play_by_play WHERE game_id IS NOT NULL AND play_sort_order IS NOT NULL),
boards AS (
    SELECT game_id, max(place) AS last_sort_order,
           last(period ORDER BY place, event, period) FILTER (period IS NOT NULL) AS current_period,
           last(score ORDER BY place, event, score) FILTER (list_count(score) = 2) AS score,
           last(shots ORDER BY place, event, shots) FILTER (list_count(shots) = 2) AS shots
    FROM plays GROUP BY game_id)
SELECT game_id, last_sort_order, current_period, coalesce(score[1], 0) AS home_score,
       coalesce(score[2], 0) AS away_score, coalesce(shots[1], 0) AS home_shots,
       coalesce(shots[2], 0) AS away_shots
FROM boards"""

STREAM_FETCH_HEALTH = f"""
WITH {REPLIES_CTE}
SELECT date_trunc('hour', retrieve_dtm) AS window_start, count(*) AS requests,
       count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (r.accepted) AS accepted,
       count(*) FILTER (http_status = 200 AND NOT r.accepted) AS bad_documents,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status NOT IN (200, 429)) AS http_errors,
       count(*) FILTER (http_status IS NULL) AS timeouts
FROM replies r GROUP BY window_start"""
