"""DuckDB SQL equivalents of the load plans."""

from collections.abc import Callable

from rinkhouse.plans.shared_sql import (
    BATCH_ELEMENTS_CTE,
    DOCUMENT_CTES,
    ELIGIBLE_CONDITION,
    GAME_FEED_CTES,
    REPLIES_CTE,
    SAME_STATE_CONDITION,
    SEASON_CLOSED_CONDITION,
    SEASON_FEED_CTES,
    SHREDDED_CTES,
    TEAM_FEED_CTES,
    WIN_COUNT_COLUMNS,
    batch_plan_sql,
    counter_ctes,
    length,
    merged,
    typed_columns_sql,
)
from rinkhouse.schemas import GAME_FIELDS, PLAY_FIELDS

SHRED_GAMES = f"WITH {GAME_FEED_CTES} SELECT * FROM latest_game_rows"

SHRED_SEASONS = f"WITH {SEASON_FEED_CTES} SELECT * FROM latest_season_rows"

RELOAD_TEAMS = f"WITH {TEAM_FEED_CTES} SELECT * FROM latest_team_rows"

MERGE_GAMES = f"WITH {GAME_FEED_CTES}, {merged('game', SAME_STATE_CONDITION)} SELECT * FROM merged_games"

MERGE_SEASONS = f"WITH {SEASON_FEED_CTES}, {merged('season', SEASON_CLOSED_CONDITION)} FROM merged_seasons"

REPLAY_SEASON_SNAPSHOTS = f"""
WITH RECURSIVE {SEASON_FEED_CTES},
queue AS (
    SELECT *, row_number() OVER (PARTITION BY season_id ORDER BY update_dtm) AS turn
    FROM season_sightings),
states(season_id, turn, last_write, writes, season_end_dtm, create_dtm, update_dtm) AS (
    SELECT season_id, 0::BIGINT, 0::BIGINT, 0, season_end_dtm, create_dtm, update_dtm
    FROM (SELECT DISTINCT season_id FROM queue) FULL JOIN seasons USING (season_id)
    UNION ALL
    SELECT t.season_id, s.turn, if({SEASON_CLOSED_CONDITION}, t.last_write, s.turn),
           t.writes + if({SEASON_CLOSED_CONDITION}, 0, 1),
           if({SEASON_CLOSED_CONDITION}, t.season_end_dtm, s.season_end_dtm),
           coalesce(t.create_dtm, s.create_dtm), if({SEASON_CLOSED_CONDITION}, t.update_dtm, s.update_dtm)
    FROM states t JOIN queue s ON s.season_id = t.season_id AND s.turn = t.turn + 1),
endings AS (FROM states QUALIFY turn = max(turn) OVER (PARTITION BY season_id)),
versions AS (FROM queue UNION ALL SELECT *, 0 FROM seasons)
SELECT v.* EXCLUDE (turn) REPLACE (e.create_dtm AS create_dtm), e.writes
FROM endings e JOIN versions v ON v.season_id = e.season_id AND v.turn = e.last_write"""

_DIFFERING_FIELDS = ", ".join(
    f"if(was.{field.column} IS DISTINCT FROM now.{field.column}, '{field.column}', NULL)"
    for field in GAME_FIELDS
)

GAME_SNAPSHOT_DIFF = f"""
WITH {GAME_FEED_CTES},
steps AS (
    SELECT retrieve_dtm, lag(retrieve_dtm) OVER (ORDER BY retrieve_dtm) AS previous_dtm
    FROM game_pages GROUP BY retrieve_dtm QUALIFY previous_dtm IS NOT NULL),
was AS (FROM game_sightings JOIN steps ON update_dtm = previous_dtm),
now AS (FROM game_sightings JOIN steps ON update_dtm = retrieve_dtm)
SELECT game_id, retrieve_dtm, previous_dtm,
       CASE WHEN was.game_id IS NULL THEN 'added' WHEN now.game_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       if(change_kind = 'changed', concat_ws(',', {_DIFFERING_FIELDS}), NULL) AS changed_columns
FROM was FULL JOIN now USING (game_id, retrieve_dtm, previous_dtm)
WHERE concat_ws(',', {_DIFFERING_FIELDS}) <> ''"""

GAME_STATE_HISTORY = f"""
WITH {GAME_FEED_CTES},
starts AS (
    SELECT *, row_number() OVER by_time AS n, count(*) OVER (PARTITION BY game_id) AS total
    FROM game_sightings WINDOW by_time AS (PARTITION BY game_id ORDER BY update_dtm)
    QUALIFY n = 1 OR game_state_id IS DISTINCT FROM lag(game_state_id) OVER by_time)
SELECT game_id, update_dtm AS valid_from, lead(update_dtm) OVER in_turn AS valid_to, game_state_id,
       home_score, visiting_score, coalesce(lead(n) OVER in_turn, total + 1) - n AS sightings
FROM starts WINDOW in_turn AS (PARTITION BY game_id ORDER BY n)"""

BACKLOG_COUNT = f"WITH {DOCUMENT_CTES} SELECT count(*) AS pending_games FROM pending"

BACKLOG_ALL_LAYERS = f"{BACKLOG_COUNT} ANTI JOIN play_by_play USING (game_id)"

NEXT_BATCH = f"""
WITH {DOCUMENT_CTES}
SELECT game_id, (row_number() OVER (ORDER BY game_id) - 1)::INT AS batch_index
FROM pending QUALIFY batch_index < 100"""

BATCH_PLAN = f"WITH {DOCUMENT_CTES} {batch_plan_sql('pending')}"

FETCH_BY_KEY = f"""
WITH {REPLIES_CTE},
asked AS (
    SELECT game_id, coalesce(min(attempt) FILTER (http_status = 200 AND attempt BETWEEN 1 AND 3), 3)
           AS attempt
    FROM games LEFT JOIN replies USING (game_id) WHERE {ELIGIBLE_CONDITION} GROUP BY game_id)
SELECT game_id, 'https://feed.rink.invalid/games/' || game_id || '/play-by-play' AS url,
       attempt::INT AS requests, http_status, strlen(body) AS body_bytes, returned_id
FROM asked LEFT JOIN replies USING (game_id, attempt)"""

APPEND_NEW_DOCUMENTS = f"""
WITH {DOCUMENT_CTES}, {BATCH_ELEMENTS_CTE}
SELECT * FROM batch_elements ANTI JOIN docs USING (game_id) WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY retrieve_dtm, batch_id, element_index) = 1
"""

BACKFILL = f"""
WITH {DOCUMENT_CTES}, {REPLIES_CTE}
SELECT game_id,
       CASE WHEN accepted THEN 'staged' WHEN http_status = 200 THEN 'bad_document'
            WHEN http_status <> 200 THEN 'http_error' ELSE 'no_reply' END AS outcome,
       if(accepted, play_count, NULL) AS play_count
FROM pending LEFT JOIN (FROM replies WHERE attempt = 1) USING (game_id)"""

BACKFILL_UNTIL_DRAINED = f"""
WITH {DOCUMENT_CTES}, {REPLIES_CTE},
successes AS (
    SELECT game_id, min(attempt) AS pass, arg_min(play_count, attempt) AS play_count
    FROM replies SEMI JOIN pending USING (game_id)
    WHERE accepted AND attempt >= 1 GROUP BY game_id),
idle AS (
    SELECT min(pass) AS idle_pass
    FROM (SELECT 1 AS pass UNION SELECT pass + 1 FROM successes EXCEPT SELECT pass FROM successes))
SELECT game_id, pass IS NOT NULL AS staged, coalesce(pass, (FROM idle))::INT AS requests, play_count
FROM pending LEFT JOIN (FROM successes WHERE pass < (FROM idle)) USING (game_id)"""

# Both rebuilds set update_dtm to the run time, which SQL cannot reproduce, so it is omitted.
SHRED_PLAYS_UNSTAMPED = f"""
WITH {SHREDDED_CTES}
SELECT * EXCLUDE (document_id, retrieve_dtm), retrieve_dtm AS create_dtm FROM shredded_plays"""

SHRED_ROSTER_UNSTAMPED = f"""
WITH {SHREDDED_CTES} SELECT * RENAME (retrieve_dtm AS create_dtm) FROM shredded_spots"""

INCREMENTAL_SHRED_PLAYS = f"""
WITH {SHREDDED_CTES},
newest AS (
    FROM docs WHERE game_id IS NOT NULL AND {length("j", "plays")} > 0
    QUALIFY row_number() OVER (PARTITION BY game_id
                               ORDER BY retrieve_dtm DESC, document_id DESC) = 1),
loaded AS (SELECT game_id, max(create_dtm) AS loaded_dtm FROM play_by_play GROUP BY game_id),
changes AS (
    SELECT game_id, document_id, if(loaded_dtm IS NULL, 'added', 'replaced') AS action
    FROM newest LEFT JOIN loaded USING (game_id) WHERE (retrieve_dtm > loaded_dtm) IS NOT FALSE),
updated AS (
    SELECT game_id, action, play_detail_home_score AS h, play_detail_away_score AS a, retrieve_dtm
    FROM shredded_plays JOIN changes USING (game_id, document_id)
    UNION ALL
    SELECT game_id, 'kept', play_detail_home_score, play_detail_away_score, create_dtm
    FROM play_by_play ANTI JOIN changes USING (game_id))
SELECT game_id, action, count(*) AS play_rows, count(coalesce(h, a)) AS scored_rows,
       max(retrieve_dtm) AS last_create_dtm
FROM updated GROUP BY ALL"""

DEDUPE_PLAYS = """
SELECT p.*, count(*) OVER play AS copies FROM play_by_play p WHERE game_id IS NOT NULL
WINDOW play AS (PARTITION BY game_id, play_sort_order, play_event_id)
QUALIFY row_number() OVER (play ORDER BY create_dtm DESC, p) = 1"""

DEDUPE_ROSTER = """
SELECT r.*, count(*) OVER spot AS copies FROM game_roster r
WHERE game_id IS NOT NULL AND player_id IS NOT NULL
WINDOW spot AS (PARTITION BY game_id, player_id)
QUALIFY row_number() OVER (spot ORDER BY create_dtm DESC, r) = 1"""

PLAYER_DIRECTORY = """
SELECT player_id, player_first_name, player_last_name, player_position_code, team_id,
       count(DISTINCT game_id) OVER career AS games_dressed,
       count(DISTINCT team_id) OVER career AS team_count,
       count(DISTINCT player_last_name) OVER career AS last_name_spellings,
       min(game_date) OVER career AS first_game_date, max(game_date) OVER career AS last_game_date
FROM game_roster r LEFT JOIN games USING (game_id) WHERE player_id IS NOT NULL
WINDOW career AS (PARTITION BY player_id)
QUALIFY row_number() OVER (career ORDER BY game_date DESC, game_id DESC, r.create_dtm DESC,
    team_id DESC, player_last_name DESC, player_first_name DESC, player_position_code DESC) = 1"""


def _table_sizes_sql(row_count_sql: Callable[[str, str], str]) -> str:
    return f"""
WITH {GAME_FEED_CTES}, {TEAM_FEED_CTES}, {SEASON_FEED_CTES}, {DOCUMENT_CTES}, {REPLIES_CTE},
{merged("game", SAME_STATE_CONDITION)}, {merged("season", SEASON_CLOSED_CONDITION)},
wanted AS (FROM merged_games ANTI JOIN docs USING (game_id) WHERE {ELIGIBLE_CONDITION}),
staging AS (
    SELECT game_id, retrieve_dtm, document_id, j FROM docs UNION ALL
    SELECT game_id, TIMESTAMP 'infinity', NULL, j
    FROM replies SEMI JOIN wanted USING (game_id) WHERE accepted AND attempt = 1)
SELECT table_name, rows_before, coalesce(rows_after, 0)::BIGINT AS rows_after
FROM (VALUES
    ('games', (SELECT count(*) FROM games), (SELECT count(*) FROM merged_games)),
    ('teams', (SELECT count(*) FROM teams), (SELECT count(*) FROM latest_team_rows)),
    ('seasons', (SELECT count(*) FROM seasons), (SELECT count(*) FROM merged_seasons)),
    ('staged_documents', (SELECT count(*) FROM docs), (SELECT count(*) FROM staging)),
    ('play_by_play', (SELECT count(*) FROM play_by_play),
        ({row_count_sql("play_by_play", "plays")})),
    ('game_roster', (SELECT count(*) FROM game_roster),
        ({row_count_sql("game_roster", "rosterSpots")}))
) sizes(table_name, rows_before, rows_after)"""


def _rebuilt_row_count_sql(table: str, array_key: str) -> str:
    return f"SELECT sum({length('j', array_key)}) FROM staging"


def _updated_row_count_sql(table: str, array_key: str) -> str:
    return f"""
    SELECT sum(if(retrieve_dtm > loaded_dtm, fresh, coalesce(stored, fresh)))
    FROM (SELECT game_id, count(*) AS stored, max(create_dtm) AS loaded_dtm FROM {table} GROUP BY 1)
    FULL JOIN (SELECT game_id, retrieve_dtm, {length("j", array_key)} AS fresh
               FROM staging WHERE game_id IS NOT NULL AND fresh > 0
               QUALIFY row_number() OVER (PARTITION BY game_id
                                          ORDER BY retrieve_dtm DESC, document_id DESC) = 1)
    USING (game_id)"""


REFRESH_WAREHOUSE = _table_sizes_sql(_rebuilt_row_count_sql)

REFRESH_INCREMENTALLY = _table_sizes_sql(_updated_row_count_sql)

FIRST_LOAD_TO_WIN_RATE = f"""
WITH {GAME_FEED_CTES}, {REPLIES_CTE},
games AS (FROM latest_game_sightings WHERE {ELIGIBLE_CONDITION}),
play_by_play AS (
    SELECT game_id, {typed_columns_sql("e", PLAY_FIELDS)}
    FROM (SELECT game_id, unnest(json_extract(j, '$.plays[*]')) AS e
          FROM replies WHERE accepted AND attempt = 1)),
{counter_ctes("score")}
SELECT scored_point, {WIN_COUNT_COLUMNS} FROM arrivals GROUP BY scored_point ORDER BY scored_point"""

PLAYER_GAME_LOGS = """
WITH kept AS (
    SELECT *, (play_sort_order, play_event_id) AS play,
           max(play_detail_duration) OVER (PARTITION BY game_id, play_sort_order, play_event_id)
           AS minutes
    FROM (FROM play_by_play WHERE game_id IS NOT NULL
          QUALIFY create_dtm = max(create_dtm)
          OVER (PARTITION BY game_id, play_sort_order, play_event_id))
    WHERE play_period_type IS DISTINCT FROM 'SO'),
named AS (
    SELECT DISTINCT game_id, play, minutes, role, player_id
    FROM (SELECT game_id, play, minutes, COLUMNS('play_detail_(.+)_player_id') AS '\\1' FROM kept)
    UNPIVOT (player_id FOR role IN (scoring, assist1, assist2, shooting, hitting, winning, losing,
                                    committed_by, drawn_by))),
dressed AS (
    SELECT DISTINCT ON (game_id, player_id) game_id, player_id, team_id, true AS listed
    FROM game_roster WHERE game_id IS NOT NULL AND player_id IS NOT NULL
    ORDER BY create_dtm DESC, team_id NULLS LAST)
SELECT game_id, player_id, team_id, listed IS TRUE AS dressed,
       count(*) FILTER (role = 'scoring') AS goals,
       count(DISTINCT play) FILTER (role IN ('assist1', 'assist2')) AS assists,
       count(DISTINCT play) FILTER (role IN ('shooting', 'scoring')) AS shot_attempts,
       count(*) FILTER (role = 'hitting') AS hits,
       count(*) FILTER (role = 'winning') AS faceoffs_won,
       count(*) FILTER (role = 'losing') AS faceoffs_lost,
       count(*) FILTER (role = 'committed_by') AS penalties,
       count(*) FILTER (role = 'drawn_by') AS penalties_drawn,
       coalesce(sum(minutes) FILTER (role = 'committed_by'), 0)::BIGINT AS penalty_minutes
FROM dressed FULL JOIN named USING (game_id, player_id) GROUP BY ALL"""

EXPORT_GAME_DOCUMENTS_WITHOUT_TEXT = """
WITH versions AS (
    SELECT game_id, create_dtm, count(*) FILTER (is_play) AS plays, count(*) - plays AS spots
    FROM (SELECT game_id, create_dtm, true AS is_play FROM play_by_play
          UNION ALL SELECT game_id, create_dtm, false FROM game_roster)
    WHERE game_id IS NOT NULL GROUP BY game_id, create_dtm)
SELECT game_id, create_dtm AS retrieve_dtm, skipped // 1000 + 1 AS piece_no,
       least(plays - skipped, 1000) AS play_count, if(skipped = 0, spots, 0) AS roster_count
FROM (SELECT *, unnest(range(0, greatest(plays, 1), 1000)) AS skipped FROM versions)"""
