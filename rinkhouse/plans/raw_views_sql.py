"""DuckDB SQL equivalents of the raw views."""

from rinkhouse.plans.shared_sql import (
    DOCUMENT_CTES,
    GAME_FEED_CTES,
    REPLIES_CTE,
    SAME_STATE_CONDITION,
    SEASON_CLOSED_CONDITION,
    SEASON_FEED_CTES,
    SHREDDED_CTES,
    key_positions_sql,
    length,
    merged,
    value,
)
from rinkhouse.schemas import GAME_FIELDS

ARCHIVE_GAME_PAGES = f"""
WITH {GAME_FEED_CTES}
SELECT retrieve_dtm, count(*) AS pages, sum({length("j", "data")})::BIGINT AS elements
FROM game_pages GROUP BY retrieve_dtm"""

ARCHIVE_GAME_ROWS = f"WITH {GAME_FEED_CTES} SELECT * FROM game_rows"

RELOAD_GAMES = f"WITH {GAME_FEED_CTES} SELECT * FROM latest_game_sightings"

_SAME_GAME_CONDITION = " AND ".join(
    f"s.{f.column} IS NOT DISTINCT FROM t.{f.column}" for f in GAME_FIELDS
)

MERGE_GAME_CORRECTIONS = (
    f"WITH {GAME_FEED_CTES}, {merged('game', _SAME_GAME_CONDITION)} FROM merged_games"
)

GAMES_DUE_FOR_MERGE = f"""
WITH {GAME_FEED_CTES}
SELECT * FROM latest_game_rows s ANTI JOIN games t ON s.game_id = t.game_id AND {SAME_STATE_CONDITION}"""

SEASONS_DUE_FOR_MERGE = f"""
WITH {SEASON_FEED_CTES}
SELECT * FROM latest_season_rows s
ANTI JOIN seasons t ON s.season_id = t.season_id AND {SEASON_CLOSED_CONDITION}"""

GAME_START_TIMES = f"""
WITH {GAME_FEED_CTES}
SELECT response_id, {value("e", "id")} AS game_id, e ->> 'easternStartTime' AS start_text,
       {value("e", "easternStartTime", "timestamp_ntz")} AS eastern_start_dtm,
       {value("e", "gameDate", "date")} AS game_date
FROM game_elements"""

PREVIEW_DOCUMENTS = "SELECT * FROM staged_documents ORDER BY document_id DESC LIMIT 100"

DOCUMENT_HEADERS = f"""
WITH {DOCUMENT_CTES}
SELECT document_id, game_id, {value("j", "season")} AS season_id,
       {value("j", "gameType")} AS game_type
FROM docs"""

DOCUMENT_VENUES = f"""
WITH {DOCUMENT_CTES}
SELECT document_id, {value("j", "homeTeam.id")} AS home_team_id,
       {value("j", "awayTeam.id")} AS away_team_id, j ->> '$.arena.default' AS arena
FROM docs"""

OPENING_PLAYS = f"""
WITH {DOCUMENT_CTES}
SELECT document_id, {value("j", "plays[0].sortOrder")} AS sort_order,
       j ->> '$.plays[0].typeDescKey' AS play_type
FROM docs"""

DOCUMENT_SHAPES = f"""
WITH {DOCUMENT_CTES}
SELECT if(json_type(j) = 'OBJECT',
          coalesce(array_to_string(list_sort(json_keys(j)), ','), ''), NULL) AS root_keys,
       count(*) AS document_count
FROM docs GROUP BY root_keys"""

RAW_ROSTER_SPOTS = f"""
WITH {DOCUMENT_CTES}
SELECT document_id, retrieve_dtm, {value("e", "playerId")} AS player_id,
       if(json_type(e) = 'OBJECT', len(json_keys(e)), NULL)::INT AS key_count
FROM raw_spots"""

PROFILE_ROSTER_KEYS = key_positions_sql("raw_spots", "e", "$")

STAGED_PLAY_POSITIONS = f"""
WITH {DOCUMENT_CTES}
SELECT document_id, {value("e", "situationCode")} AS situation_code,
       {value("e", "details.xCoord")} AS x, {value("e", "details.yCoord")} AS y
FROM raw_plays"""

STAGED_PLAYER_NAMES = f"""
WITH {DOCUMENT_CTES}
SELECT DISTINCT e ->> 'playerId' AS player, e ->> '$.firstName.default' AS first_name,
       e ->> '$.firstName.fr' AS french_first_name, e ->> '$.lastName.default' AS last_name
FROM raw_spots"""

ROSTER_AS_OF_LAST_RETRIEVAL = f"""
WITH {SHREDDED_CTES}
SELECT * RENAME (retrieve_dtm AS create_dtm), (SELECT max(retrieve_dtm) FROM docs) AS update_dtm
FROM shredded_spots"""

MISDIRECTED_REPLIES = f"""
WITH {REPLIES_CTE}
SELECT game_id, attempt, returned_id, returned_id <> game_id AS is_misdirected FROM replies"""
