"""The results of the quality plans in DuckDB's SQL."""

from rinkhouse.plans.shared_sql import (
    BATCH_ELEMENTS_CTE,
    DOCUMENT_CTES,
    ELIGIBLE_CONDITION,
    FULL_SCORES_CTE,
    GAME_FEED_CTES,
    PLAY_ORDER_DESC,
    PLAY_ORDER,
    SEASON_FEED_CTES,
    TEAM_FEED_CTES,
    key_positions_sql,
    length,
    parsed,
    value,
)
from rinkhouse.schemas import GAME_FIELDS, PLAY_FIELDS, ROSTER_FIELDS

_JSON_TYPE = """CASE coalesce(json_type(e), 'NULL') WHEN 'OBJECT' THEN 'object'
    WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'NULL' THEN 'null' ELSE 'number' END"""

PROFILE_ROOT_KEYS = key_positions_sql("docs", "j", "$")

PROFILE_PLAY_KEYS = key_positions_sql("docs", "j", "$.plays[0]")

PROFILE_DETAIL_KEYS = key_positions_sql("docs", "j", "$.plays[0].details")

PROFILE_ALL_DETAIL_KEYS = f"""
WITH {DOCUMENT_CTES},
members AS (
    SELECT play_type, keys, unnest(keys) AS key, unnest(json_type(e, '$.details.*')) AS kind
    FROM (SELECT e, e ->> 'typeDescKey' AS play_type, json_keys(e, '$.details') AS keys
          FROM raw_plays))
SELECT play_type, key, count(*) AS plays, count(*) FILTER (kind = 'NULL') AS null_values,
       min(list_position(list_sort(keys), key)) - 1 AS min_index,
       max(list_position(list_sort(keys), key)) - 1 AS max_index
FROM members GROUP BY play_type, key"""

JSON_PATH_CENSUS = f"""
WITH RECURSIVE {DOCUMENT_CTES},
nodes(document_id, path, e) AS (
    SELECT document_id, '$', j FROM docs WHERE j IS NOT NULL
    UNION ALL
    SELECT document_id, path || coalesce('.' || unnest(json_keys(e)), '[]'),
           unnest(list_concat(json_extract(e, '$.*'), json_extract(e, '$[*]')))
    FROM nodes)
SELECT path, {_JSON_TYPE} AS json_type, count(*) AS occurrences,
       count(DISTINCT document_id) AS document_count
FROM nodes GROUP BY ALL"""

UNMAPPED_KEYS = f"""
WITH {DOCUMENT_CTES},
objects AS (
    SELECT document_id, retrieve_dtm, 'document' AS scope, json_keys(j) AS keys,
           ['id', 'periodDescriptor', 'plays', 'rosterSpots'] AS mapped FROM docs
    UNION ALL SELECT document_id, retrieve_dtm, 'play', json_keys(e),
           {[f.keys[0] for f in PLAY_FIELDS]} FROM raw_plays
    UNION ALL SELECT document_id, retrieve_dtm, 'details', json_keys(e, '$.details'),
           {[f.keys[1] for f in PLAY_FIELDS if f.column.startswith("play_detail_")]} FROM raw_plays
    UNION ALL SELECT document_id, retrieve_dtm, 'roster', json_keys(e),
           {[f.keys[0] for f in ROSTER_FIELDS]} FROM raw_spots)
SELECT scope, key, count(*) AS occurrences, count(DISTINCT document_id) AS document_count,
       min(retrieve_dtm) AS first_seen_dtm, max(retrieve_dtm) AS last_seen_dtm
FROM (SELECT *, unnest(keys) AS key FROM objects) WHERE NOT list_contains(mapped, key) GROUP BY ALL
"""

_CAST_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{field.column}' AS column_name, count(*) FILTER (kind = 'NULL') AS missing_count,
           count(number) AS cast_count, count(number) FILTER (kind = 'VARCHAR') AS quoted_count,
           count(*) - missing_count - cast_count AS failed_count,
           min(document_id) FILTER (kind <> 'NULL' AND number IS NULL) AS first_failed_document_id
    FROM (SELECT document_id, coalesce(json_type(e, '$.{field.path}'), 'NULL') AS kind,
                 {value("e", field.path)} AS number FROM raw_plays)"""
    for field in PLAY_FIELDS
    if field.data_type == "bigint"
)

CAST_FAILURE_REPORT = f"WITH {DOCUMENT_CTES} {_CAST_COUNTS}"

VALIDATE_DOCUMENTS = f"""
WITH {DOCUMENT_CTES},
sized AS (
    SELECT *, {length("j", "plays")} AS play_count, {length("j", "rosterSpots")} AS roster_count,
           row_number() OVER (PARTITION BY game_id ORDER BY retrieve_dtm, document_id) AS n
    FROM docs)
SELECT document_id, game_id,
       CASE WHEN j IS NULL THEN 'unreadable' WHEN game_id IS NULL THEN 'no_id'
            WHEN n > 1 THEN 'repeated'
            WHEN game_id NOT IN (SELECT game_id FROM games) THEN 'unknown_game'
            WHEN play_count = 0 THEN 'no_plays' WHEN roster_count = 0 THEN 'no_roster'
            ELSE 'ok' END AS verdict,
       play_count, roster_count
FROM sized"""

NOT_IN_NULL_AWARE = f"""
WITH {DOCUMENT_CTES}, {BATCH_ELEMENTS_CTE}
SELECT batch_id, element_index, game_id,
       game_id NOT IN (SELECT game_id FROM docs) AS absent_from_all,
       game_id NOT IN (SELECT game_id FROM docs WHERE game_id IS NOT NULL) AS absent_from_known
FROM batch_elements"""

# Two engines may spell the same JSON differently, so the text is left out.
FLATTEN_INDEXED_WITHOUT_TEXT = f"""
WITH {GAME_FEED_CTES}
SELECT response_id, element_index, retrieve_dtm, '[' || element_index || ']' AS path,
       {_JSON_TYPE} AS json_type, {value("e", "id")} AS game_id
FROM game_elements"""

_KEY_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}s' AS feed, retrieve_dtm, responses, unusable_responses,
           coalesce(sum(copies), 0)::BIGINT AS elements,
           coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_ids,
           count(id) AS distinct_ids, count(id) FILTER (copies > 1) AS repeated_ids,
           count(id) FILTER (versions > 1) AS conflicting_ids
    FROM (SELECT retrieve_dtm, count(*) AS responses,
                 count(*) FILTER (json_type(j, '$.data') IS DISTINCT FROM 'ARRAY')
                 AS unusable_responses
          FROM {name}_responses GROUP BY ALL)
    LEFT JOIN (SELECT update_dtm AS retrieve_dtm, {name}_id AS id, count(*) AS copies,
                      count(DISTINCT r) AS versions
               FROM {name}_rows r GROUP BY ALL) USING (retrieve_dtm)
    GROUP BY ALL""" for name in ("game", "team", "season"))

SNAPSHOT_KEY_CHECK = (
    f"WITH {GAME_FEED_CTES}, {TEAM_FEED_CTES}, {SEASON_FEED_CTES} {_KEY_COUNTS}"
)

_DIFFERENCES = " UNION ALL ".join(
    f"""
    SELECT game_id, '{field.column}' AS column_name,
           string_split(t.{field.column}::VARCHAR, '.')[1] AS stored_value,
           string_split(s.{field.column}::VARCHAR, '.')[1] AS incoming_value
    FROM games t JOIN latest_game_sightings s USING (game_id, game_state_id)
    WHERE t.{field.column} IS DISTINCT FROM s.{field.column}""" for field in GAME_FIELDS
)

MISSED_GAME_CORRECTIONS = f"WITH {GAME_FEED_CTES} {_DIFFERENCES}"

_ORPHAN_COUNTS = (
    f"""
    SELECT '{link}' AS link, count(*) AS checked_rows,
           count(*) FILTER (found IS NULL) AS orphan_rows,
           count(DISTINCT key) FILTER (found IS NULL) AS orphan_keys
    FROM (SELECT [{child_key}] AS key FROM {child} WHERE list_count(key) = len(key))
    LEFT JOIN (SELECT DISTINCT [{parent_key}] AS key, 1 AS found FROM {parent}) USING (key)"""
    for link, child, child_key, parent, parent_key in (
        ("game_season", "games", "season_id", "seasons", "season_id"),
        ("game_home_team", "games", "home_team_id", "teams", "team_id"),
        ("game_visiting_team", "games", "visiting_team_id", "teams", "team_id"),
        ("play_game", "play_by_play", "game_id", "games", "game_id"),
        ("roster_game", "game_roster", "game_id", "games", "game_id"),
        (
            "play_team",
            "play_by_play",
            "play_detail_event_owner_team_id",
            "teams",
            "team_id",
        ),
        ("roster_team", "game_roster", "team_id", "teams", "team_id"),
        (
            "play_scorer",
            "play_by_play",
            "game_id, play_detail_scoring_player_id",
            "game_roster",
            "game_id, player_id",
        ),
    )
)

ORPHAN_REFERENCES = " UNION ALL ".join(_ORPHAN_COUNTS)

LAYER_COVERAGE = f"""
WITH {DOCUMENT_CTES},
marked AS (
    SELECT season_id, game_type, EXISTS (FROM docs d WHERE d.game_id = g.game_id) AS staged,
           EXISTS (FROM play_by_play p WHERE p.game_id = g.game_id) AS curated,
           EXISTS (FROM game_roster r WHERE r.game_id = g.game_id) AS rostered
    FROM games g WHERE {ELIGIBLE_CONDITION})
SELECT season_id, game_type, count(*) AS eligible_games,
       count(*) FILTER (staged AND NOT curated) AS staged_only,
       count(*) FILTER (curated AND NOT staged) AS curated_only,
       count(*) FILTER (staged AND curated) AS in_both,
       count(*) FILTER (NOT staged AND NOT curated) AS in_neither,
       count(*) FILTER (curated AND NOT rostered) AS curated_without_roster
FROM marked GROUP BY ALL"""

RECONCILE_FINAL_SCORES = f"""
WITH {FULL_SCORES_CTE},
endings AS (
    SELECT game_id, h, a, bool_or(period_type = 'SO') OVER (PARTITION BY game_id) AS shootout
    FROM scores QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY {PLAY_ORDER_DESC}) = 1)
SELECT game_id, home_score, visiting_score, h AS last_home_score, a AS last_away_score,
       CASE WHEN home_score + visiting_score IS NULL THEN 'no_final'
            WHEN home_score = h AND visiting_score = a THEN 'match'
            WHEN shootout AND h = a AND [home_score - h, visiting_score - a] IN ([0, 1], [1, 0])
            THEN 'shootout' ELSE 'mismatch' END AS verdict
FROM games JOIN endings USING (game_id)"""

SCORE_SEQUENCE_ANOMALIES = f"""
WITH {FULL_SCORES_CTE},
moves AS (
    SELECT game_id, h - lag(h, 1, 0) OVER in_order AS dh, a - lag(a, 1, 0) OVER in_order AS da
    FROM scores WINDOW in_order AS (PARTITION BY game_id ORDER BY {PLAY_ORDER})),
kinds AS (
    SELECT game_id, CASE WHEN least(dh, da) < 0 THEN 'fell' WHEN dh + da = 0 THEN 'unchanged'
        WHEN least(dh, da) > 0 THEN 'both' WHEN dh + da > 1 THEN 'jump' ELSE 'regular' END AS kind
    FROM moves
    UNION ALL SELECT game_id, 'one' FROM play_by_play
    WHERE (play_detail_home_score IS NULL) <> (play_detail_away_score IS NULL))
SELECT game_id, count(*) FILTER (kind = 'one') AS one_score_rows,
       count(*) FILTER (kind = 'fell') AS fell_rows,
       count(*) FILTER (kind = 'unchanged') AS unchanged_rows,
       count(*) FILTER (kind = 'both') AS both_rose_rows,
       count(*) FILTER (kind = 'jump') AS jump_rows,
       count(*) FILTER (kind = 'regular') AS regular_rows
FROM kinds WHERE game_id IS NOT NULL GROUP BY game_id HAVING regular_rows < count(*)"""

PLAY_SESSIONS = """
WITH placed AS (
    SELECT DISTINCT game_id, play_sort_order AS place, play_event_id, play_period_num AS period
    FROM play_by_play WHERE game_id IS NOT NULL AND place IS NOT NULL AND period IS NOT NULL),
marked AS (
    SELECT *, row_number() OVER in_order AS n, period < lag(period) OVER in_order AS restarts
    FROM placed WINDOW in_order AS (PARTITION BY game_id ORDER BY place, play_event_id, period))
SELECT game_id, session_no, min(place) AS first_sort_order, max(place) AS last_sort_order,
       max(period) AS last_period, count(*) AS plays
FROM (SELECT *, 1 + count(*) FILTER (restarts) OVER (PARTITION BY game_id ORDER BY n) AS session_no
      FROM marked)
GROUP BY game_id, session_no"""

SEASON_COMPLETENESS = """
WITH counted AS (
    SELECT season_id, game_type, NULL AS total, game_id FROM games
    WHERE season_id IS NOT NULL AND game_type IN (2, 3)
    UNION ALL SELECT season_id, 2, total_regular_season_games, NULL FROM seasons
    UNION ALL SELECT season_id, 3, total_playoff_games, NULL FROM seasons)
SELECT season_id, game_type, max(total) AS announced_games, count(game_id) AS stored_games,
       announced_games - stored_games AS missing_games
FROM counted GROUP BY season_id, game_type"""

STALE_DOCUMENTS = f"""
WITH staged AS (
    SELECT {value("j", "id")} AS game_id, retrieve_dtm, {length("j", "plays")} AS plays
    FROM (SELECT retrieve_dtm, {parsed("play_by_play_json")} AS j
          FROM (FROM staged_documents UNION ALL FROM gameday_documents))),
ended AS (
    SELECT game_id, coalesce(max(e.end_dtm), update_dtm) AS end_dtm,
           count(e.end_dtm) > 0 AS end_known
    FROM games LEFT JOIN game_endings e USING (game_id) WHERE {ELIGIBLE_CONDITION}
    GROUP BY game_id, update_dtm)
SELECT game_id, end_dtm, end_known, max(retrieve_dtm) AS last_retrieve_dtm, count(*) AS copies,
       first(plays ORDER BY retrieve_dtm DESC, plays DESC) AS play_count
FROM ended JOIN staged USING (game_id)
GROUP BY game_id, end_dtm, end_known HAVING bool_and(retrieve_dtm < end_dtm)"""

LOST_FEED_PAGES = f"""
WITH responses AS (
    SELECT *, json_type(j, '$.data') IS NOT DISTINCT FROM 'ARRAY' AS usable
    FROM (SELECT *, {parsed("body")} AS j FROM paged_game_feed)),
elements AS (
    SELECT list_id, retrieve_dtm, place, {value("e", "id")} AS id
    FROM (SELECT *, unnest(json_extract(j, '$.data[*]')) AS e,
                 page_offset + generate_subscripts(json_extract(j, '$.data[*]'), 1) - 1 AS place
          FROM responses WHERE usable)),
uncovered AS (
    SELECT *, place - row_number() OVER (PARTITION BY list_id, retrieve_dtm ORDER BY place) AS run
    FROM (SELECT list_id, retrieve_dtm, max(list_total) AS total, unnest(range(total)) AS place
          FROM responses GROUP BY list_id, retrieve_dtm)
    ANTI JOIN elements USING (list_id, retrieve_dtm, place)),
gaps AS (
    SELECT list_id, retrieve_dtm, min(place) AS first_offset, count(*) AS missing_elements,
           total AS list_total
    FROM uncovered GROUP BY list_id, retrieve_dtm, total, run),
bounded AS (
    SELECT *,
           (SELECT count(*) FROM responses r
            WHERE r.list_id = g.list_id AND r.retrieve_dtm = g.retrieve_dtm AND NOT usable
            AND page_offset - first_offset BETWEEN 0 AND missing_elements - 1) AS failed_responses,
           (SELECT max(id) FROM elements e WHERE e.list_id = g.list_id
            AND e.retrieve_dtm = g.retrieve_dtm AND place < first_offset) AS lower_game_id,
           (SELECT min(id) FROM elements e WHERE e.list_id = g.list_id
            AND e.retrieve_dtm = g.retrieve_dtm AND place > first_offset) AS upper_game_id
    FROM gaps g)
SELECT *, (SELECT count(DISTINCT id) FROM elements e
           WHERE e.list_id = g.list_id AND e.retrieve_dtm < g.retrieve_dtm
           AND (id > lower_game_id AND id < upper_game_id) IS NOT FALSE) AS unseen_games
FROM bounded g"""
