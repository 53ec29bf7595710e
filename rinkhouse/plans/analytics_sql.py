"""DuckDB reference queries for the analytics plans that have exact results."""

from rinkhouse.plans.shared_sql import (
    FULL_SCORES_CTE,
    PLAY_ORDER_DESC,
    PLAY_ORDER,
    WIN_COUNT_COLUMNS,
    counter_ctes,
)

_GOAL_CTES = counter_ctes("score")

_TEAM_GAMES_CTES = """
results AS (
    FROM games WHERE game_type IN (2, 3) AND game_state_id = 7 AND home_team_id <> visiting_team_id
    AND home_score IS NOT NULL AND visiting_score IS NOT NULL),
team_games AS (
    SELECT *, home_team_id AS team_id, visiting_team_id AS opponent_id,
           home_score AS scored, visiting_score AS conceded FROM results
    UNION ALL SELECT *, visiting_team_id, home_team_id, visiting_score, home_score FROM results)"""

PLAYS_WITH_OUTCOME = """
SELECT p.*, ((home_score > visiting_score) IS TRUE)::INT AS home_win,
       ((visiting_score > home_score) IS TRUE)::INT AS visiting_win
FROM play_by_play p JOIN games USING (game_id)
WHERE coalesce(play_detail_home_score, play_detail_away_score) IS NOT NULL"""

SCORING_EVENTS = f"""
WITH {_GOAL_CTES}
SELECT game_id, play_sort_order, play_event_id, h AS play_detail_home_score,
       a AS play_detail_away_score, h_won::INT AS home_win, a_won::INT AS visiting_win,
       h_rose::INT AS home_scored, a_rose::INT AS visiting_scored, won::INT AS scored_and_won,
       scored_point, ahead::INT AS scored_first, (ahead AND won)::INT AS scored_first_and_won
FROM events"""

FIRST_TO_N_WIN_RATE = f"""
WITH {_GOAL_CTES}
SELECT scored_point, {WIN_COUNT_COLUMNS} FROM arrivals GROUP BY scored_point ORDER BY scored_point"""

FIRST_TO_N_SHOTS_WIN_RATE = f"""
WITH {counter_ctes("shots_on_goal")}
SELECT scored_point AS shot_number, {WIN_COUNT_COLUMNS} FROM arrivals GROUP BY shot_number"""

FIRST_TO_N_BY_SEASON = f"""
WITH {_GOAL_CTES}
SELECT 'season_type' AS grain, season_id, game_type, scored_point, {WIN_COUNT_COLUMNS}
FROM arrivals GROUP BY season_id, game_type, scored_point
UNION ALL SELECT 'season', season_id, NULL, scored_point, {WIN_COUNT_COLUMNS}
FROM arrivals GROUP BY season_id, scored_point
UNION ALL SELECT 'all', NULL, NULL, scored_point, {WIN_COUNT_COLUMNS} FROM arrivals GROUP BY scored_point
"""

FIRST_TO_N_BY_TEAM = f"""
WITH {_GOAL_CTES},
sides AS (
    SELECT home_team_id AS team_id, 'home' AS side, h AS scored_point, h_won AS won
    FROM events WHERE h_rose AND h > a
    UNION ALL SELECT visiting_team_id, 'visiting', a, a_won FROM events WHERE a_rose AND a > h),
names AS (
    FROM teams
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY update_dtm DESC, team_name) = 1)
SELECT team_id, side, scored_point, team_name, {WIN_COUNT_COLUMNS}
FROM sides LEFT JOIN names USING (team_id) GROUP BY team_id, side, scored_point, team_name"""

FIRST_TO_N_STANDARD_ERROR = f"""
WITH {_GOAL_CTES},
rated AS (SELECT *, avg(won::INT) OVER (PARTITION BY scored_point) AS win_rate FROM arrivals),
residuals AS (
    SELECT scored_point, win_rate, game_id, count(*) AS tried, sum(won::INT - win_rate) AS residual
    FROM rated GROUP BY ALL)
SELECT scored_point, sum(tried)::BIGINT AS arrivals, win_rate,
       sqrt(sum(residual * residual)) / sum(tried) AS standard_error
FROM residuals GROUP BY scored_point, win_rate"""

WIN_RATE_BY_PERIOD_LEAD = f"""
WITH {FULL_SCORES_CTE},
breaks AS (
    SELECT game_id, home_score - visiting_score AS margin, unnest([1, 2]) AS after_period
    FROM games SEMI JOIN play_by_play USING (game_id)
    WHERE game_state_id = 7 AND margin IS NOT NULL),
leads AS (
    SELECT *, coalesce((SELECT h - a FROM scores s
                        WHERE s.game_id = b.game_id AND play_period_num <= after_period
                        ORDER BY {PLAY_ORDER_DESC} LIMIT 1), 0) AS home_lead
    FROM breaks b)
SELECT after_period, home_lead, count(*) AS game_count, count(*) FILTER (margin > 0) AS home_wins,
       count(*) FILTER (margin < 0) AS visiting_wins, count(*) FILTER (margin = 0) AS tied_games,
       home_wins / game_count AS home_win_rate
FROM leads GROUP BY after_period, home_lead"""

LEAD_CHANGES_AND_COMEBACKS = f"""
WITH {FULL_SCORES_CTE},
leaders AS (
    SELECT game_id, h - a AS margin, nullif(sign(h - a), 0) AS leader,
           lag(leader IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY {PLAY_ORDER}) AS last_leader
    FROM scores),
summaries AS (
    SELECT game_id, count(*) FILTER (leader <> last_leader) AS lead_changes,
           greatest(max(margin), 0) AS largest_home_lead,
           greatest(max(-margin), 0) AS largest_visiting_lead
    FROM leaders GROUP BY game_id)
SELECT s.*, CASE sign(home_score - visiting_score) WHEN 1 THEN 'home' WHEN -1 THEN 'visiting' END
       AS winner,
       CASE winner WHEN 'home' THEN largest_visiting_lead WHEN 'visiting' THEN largest_home_lead END
       AS deficit_overcome
FROM summaries s JOIN games USING (game_id)"""

SHOTS_BY_SCORE_STATE = f"""
WITH {FULL_SCORES_CTE},
moments AS (
    SELECT game_id, play_sort_order, h - a AS margin FROM scores WHERE play_sort_order IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, play_sort_order
                               ORDER BY {PLAY_ORDER_DESC}) = 1),
attempts AS (
    SELECT DISTINCT game_id, play_sort_order, play_event_id, play_type_description_key AS kind,
           play_detail_event_owner_team_id AS team_id,
           if(team_id = home_team_id, 1, -1) AS direction
    FROM play_by_play JOIN games USING (game_id)
    WHERE play_sort_order IS NOT NULL AND team_id IN (home_team_id, visiting_team_id)
      AND kind IN ('goal', 'shot-on-goal', 'missed-shot', 'blocked-shot'))
SELECT team_id, direction * coalesce(margin, 0) AS goal_lead, count(*) AS attempts,
       count(*) FILTER (kind = 'goal') AS goals, goals / count(*) AS goal_rate
FROM attempts s ASOF LEFT JOIN moments m
  ON s.game_id = m.game_id AND s.play_sort_order > m.play_sort_order
GROUP BY team_id, goal_lead"""

PENALTY_KILL_RATES = """
WITH timed AS (
    SELECT *, play_detail_event_owner_team_id AS team_id,
           (play_period_num - 1) * 1200 + try_cast(play_time_in_period[1:2] AS INT) * 60
           + try_cast(play_time_in_period[4:5] AS INT) AS moment
    FROM play_by_play
    WHERE regexp_full_match(play_time_in_period, '[0-9][0-9]:[0-5][0-9]')
      AND moment IS NOT NULL AND team_id IS NOT NULL),
minors AS (
    SELECT DISTINCT game_id, play_sort_order, play_event_id, team_id, moment FROM timed
    WHERE play_type_description_key = 'penalty' AND play_detail_duration = 2),
outcomes AS (
    SELECT *, EXISTS (FROM timed g WHERE g.play_type_description_key = 'goal'
                      AND g.game_id = m.game_id AND g.team_id <> m.team_id
                      AND g.moment - m.moment BETWEEN 1 AND 120) AS scored_on
    FROM minors m)
SELECT season_id, team_id, count(*) AS penalties, count(*) FILTER (scored_on) AS conceded,
       (penalties - conceded) / penalties AS kill_rate
FROM outcomes JOIN games USING (game_id) GROUP BY season_id, team_id"""

TEAM_BOX_SCORES = """
WITH plays AS (
    SELECT game_id, play_detail_event_owner_team_id AS team_id, play_sort_order, play_event_id,
           play_type_description_key AS kind, max(play_detail_duration) AS duration
    FROM play_by_play WHERE game_id IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL)
SELECT game_id, team_id, count(*) FILTER (kind = 'goal') AS goals,
       goals + count(*) FILTER (kind = 'shot-on-goal') AS shots_on_goal,
       shots_on_goal + count(*) FILTER (kind IN ('missed-shot', 'blocked-shot')) AS shot_attempts,
       count(*) FILTER (kind = 'hit') AS hits, count(*) FILTER (kind = 'faceoff') AS faceoffs_won,
       count(*) FILTER (kind = 'giveaway') AS giveaways,
       count(*) FILTER (kind = 'takeaway') AS takeaways,
       count(*) FILTER (kind = 'penalty') AS penalties,
       coalesce(sum(duration) FILTER (kind = 'penalty'), 0)::BIGINT AS penalty_minutes
FROM plays GROUP BY game_id, team_id"""

SHOT_LOCATION_GRID = """
WITH attempts AS (
    SELECT DISTINCT game_id, play_sort_order, play_event_id, play_type_description_key AS kind,
           play_detail_x_coordinate AS x, play_detail_y_coordinate AS y
    FROM play_by_play WHERE game_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
      AND kind IN ('goal', 'shot-on-goal', 'missed-shot'))
SELECT floor(abs(x) / 5)::BIGINT * 5 AS cell_x, floor(if(x < 0, -y, y) / 5)::BIGINT * 5 AS cell_y,
       count(*) AS attempts, count(*) FILTER (kind = 'goal') AS goals, goals / count(*) AS goal_rate
FROM attempts GROUP BY cell_x, cell_y"""

SEASON_STANDINGS = f"""
WITH {_TEAM_GAMES_CTES},
records AS (
    SELECT season_id, team_id, count(*) AS games_played,
           count(*) FILTER (scored > conceded) AS wins,
           count(*) FILTER (scored < conceded AND NOT consoled) AS losses,
           count(*) FILTER (scored < conceded AND consoled) AS overtime_losses,
           count(*) FILTER (scored = conceded) AS tied_games,
           2 * wins + overtime_losses + tied_games AS points,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against
    FROM (SELECT *, (period > 3 AND point_for_ot_loss_in_us = 1) IS TRUE AS consoled
          FROM team_games JOIN seasons USING (season_id) WHERE game_type = 2)
    GROUP BY season_id, team_id)
SELECT *, rank() OVER (PARTITION BY season_id
                       ORDER BY points DESC, wins DESC, goals_against - goals_for)::INT AS standing
FROM records"""

TEAM_WIN_STREAKS = f"""
WITH {_TEAM_GAMES_CTES},
dated AS (
    SELECT *, count(*) FILTER (scored <= conceded)
              OVER (PARTITION BY season_id, team_id ORDER BY game_date, game_id) AS setbacks
    FROM team_games WHERE season_id IS NOT NULL AND game_date IS NOT NULL),
streaks AS (
    SELECT season_id, team_id, setbacks, list(game_id ORDER BY game_date, game_id) AS ids
    FROM dated WHERE scored > conceded GROUP BY ALL),
best AS (
    SELECT season_id, team_id, count(ids) AS streak_count,
           first(ids ORDER BY len(ids) DESC, setbacks) AS ids
    FROM (SELECT DISTINCT season_id, team_id FROM dated)
    LEFT JOIN streaks USING (season_id, team_id)
    GROUP BY season_id, team_id)
SELECT season_id, team_id, streak_count, coalesce(len(ids), 0) AS longest_streak,
       ids[1] AS first_game_id, ids[-1] AS last_game_id
FROM best"""

FRANCHISE_HEAD_TO_HEAD = f"""
WITH {_TEAM_GAMES_CTES},
clubs AS (
    FROM teams
    QUALIFY row_number() OVER (PARTITION BY team_id
                               ORDER BY update_dtm DESC, franchise_id DESC) = 1)
SELECT a.franchise_id AS franchise_a, b.franchise_id AS franchise_b, count(*) AS game_count,
       count(*) FILTER (scored > conceded) AS a_wins, count(*) FILTER (scored < conceded) AS b_wins,
       count(*) FILTER (scored = conceded) AS tied_games, sum(scored)::BIGINT AS a_goals,
       sum(conceded)::BIGINT AS b_goals, max(game_date) AS last_game_date
FROM team_games g JOIN clubs a ON a.team_id = g.team_id JOIN clubs b ON b.team_id = g.opponent_id
WHERE a.franchise_id < b.franchise_id GROUP BY ALL"""

PLAYER_TEAM_STINTS = """
WITH appearances AS (
    SELECT DISTINCT player_id, game_id, team_id, game_date
    FROM game_roster JOIN games USING (game_id)
    WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND game_date IS NOT NULL
      AND game_type IN (1, 2, 3)),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id, team_id) AS n,
           row_number() OVER (PARTITION BY player_id, team_id
                              ORDER BY game_date, game_id) AS in_team
    FROM appearances)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY min(n))::INT AS stint_no,
       team_id, min(game_date) AS first_game_date, max(game_date) AS last_game_date,
       count(*) AS appearances
FROM placed GROUP BY player_id, team_id, n - in_team"""

SCORING_LEADERS = """
WITH goals AS (
    SELECT season_id, [game_id, play_sort_order, play_event_id] AS goal,
           play_detail_scoring_player_id AS scorer,
           [play_detail_assist1_player_id, play_detail_assist2_player_id] AS helpers
    FROM play_by_play p JOIN games USING (game_id)
    WHERE play_type_description_key = 'goal' AND play_period_type IS DISTINCT FROM 'SO'
      AND game_type = 2 AND season_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY goal ORDER BY p.create_dtm DESC) = 1),
credits AS (
    SELECT season_id, goal, scorer AS player_id, true AS scored FROM goals
    UNION SELECT season_id, goal, unnest(helpers), false FROM goals),
leaders AS (
    SELECT season_id, player_id, count(*) FILTER (scored) AS goals,
           count(*) FILTER (NOT scored) AS assists, count(*) AS points,
           rank() OVER (PARTITION BY season_id ORDER BY points DESC, assists)::INT AS standing
    FROM credits WHERE player_id IS NOT NULL GROUP BY season_id, player_id)
SELECT season_id, player_id,
       (SELECT player_last_name FROM game_roster r
        WHERE r.player_id = l.player_id AND player_last_name IS NOT NULL
        GROUP BY player_last_name ORDER BY count(*) DESC, player_last_name LIMIT 1)
       AS player_last_name, goals, assists, points, standing
FROM leaders l WHERE standing <= 10"""

GOALIE_SAVE_LEADERS = """
WITH shots AS (
    SELECT DISTINCT game_id, play_sort_order, play_event_id, play_type_description_key AS kind,
           play_detail_goalie_in_net_id AS goalie_id
    FROM play_by_play
    WHERE kind IN ('goal', 'shot-on-goal') AND goalie_id IS NOT NULL
      AND play_period_type IS DISTINCT FROM 'SO' AND game_id IN
          (SELECT game_id FROM play_by_play WHERE play_type_description_key = 'shot-on-goal')),
records AS (
    SELECT season_id, goalie_id, count(DISTINCT game_id) AS games_played, count(*) AS shots_faced,
           count(*) FILTER (kind = 'goal') AS goals_against,
           (shots_faced - goals_against) / shots_faced AS save_rate
    FROM shots JOIN games USING (game_id) JOIN seasons USING (season_id) WHERE game_type = 2
    GROUP BY season_id, goalie_id
    HAVING (games_played >= max(minimum_regular_games_for_goalie_stats_leaders)) IS NOT FALSE)
SELECT *, rank() OVER (PARTITION BY season_id ORDER BY save_rate DESC)::INT AS standing FROM records
"""

PREGAME_TEAM_FORM = """
WITH taken AS (
    FROM games
    WHERE game_type IN (2, 3) AND game_date IS NOT NULL AND home_team_id <> visiting_team_id),
sides AS (
    SELECT *, 'home' AS side, home_team_id AS team_id, home_score AS scored,
           visiting_score AS conceded FROM taken
    UNION ALL SELECT *, 'visiting', visiting_team_id, visiting_score, home_score FROM taken),
paired AS (
    SELECT now.game_id, now.team_id, now.side, now.game_date, old.game_date AS played_on,
           old.scored, old.conceded,
           row_number() OVER (PARTITION BY now.game_id, now.team_id
                              ORDER BY old.game_date DESC, old.game_id DESC) <= 10 AS recent
    FROM sides now
    LEFT JOIN (FROM sides WHERE game_state_id = 7 AND scored + conceded IS NOT NULL) old
    ON old.team_id = now.team_id AND old.game_date < now.game_date)
SELECT game_id, team_id, side, game_date, count(played_on) AS prior_games,
       game_date - max(played_on) AS days_since_last,
       avg((scored > conceded)::INT) FILTER (recent) AS recent_win_rate,
       avg(scored) FILTER (recent) AS recent_goals_for,
       avg(conceded) FILTER (recent) AS recent_goals_against
FROM paired GROUP BY game_id, team_id, side, game_date"""

MANPOWER_TIME_AND_GOALS = """
WITH moments AS (
    SELECT game_id, season_id, home_team_id, visiting_team_id, play_sort_order, play_event_id,
           play_period_num AS part, play_situation_code AS code,
           try_cast(play_time_in_period[:2] AS INT) * 60 + try_cast(play_time_in_period[4:] AS INT)
           AS clock,
           list(play_detail_event_owner_team_id) FILTER (play_type_description_key = 'goal')
           AS scorers
    FROM play_by_play JOIN games USING (game_id)
    WHERE home_team_id <> visiting_team_id AND play_sort_order IS NOT NULL AND part IS NOT NULL
    AND code BETWEEN 0 AND 9999 AND regexp_full_match(play_time_in_period, '[0-9]{2}:[0-5][0-9]')
    GROUP BY ALL),
timed AS (
    SELECT *, if(lead(part) OVER game = part, greatest(lead(clock) OVER game - clock, 0), 0) AS span
    FROM moments
    WINDOW game AS (PARTITION BY game_id
                    ORDER BY play_sort_order, play_event_id NULLS LAST, part, clock, code)),
sides AS (
    SELECT *, home_team_id AS team_id, visiting_team_id AS opponent_id,
           (code // 10 % 10)::INT AS own_skaters, (code // 100 % 10)::INT AS opponent_skaters
    FROM timed
    UNION ALL
    SELECT *, visiting_team_id, home_team_id, (code // 100 % 10)::INT, (code // 10 % 10)::INT
    FROM timed)
SELECT season_id, team_id, own_skaters, opponent_skaters, sum(span)::BIGINT AS seconds_played,
       count(*) FILTER (list_contains(scorers, team_id)) AS goals_for,
       count(*) FILTER (list_contains(scorers, opponent_id)) AS goals_against,
       goals_for * 3600 / nullif(seconds_played, 0) AS goals_for_per_hour,
       goals_against * 3600 / nullif(seconds_played, 0) AS goals_against_per_hour
FROM sides GROUP BY season_id, team_id, own_skaters, opponent_skaters"""
