"""Pieces of DuckDB SQL that several plans' SQL statements share.

DuckDB's parser admits repeated keys and trailing commas, so on such text the SQL and the plans
differ by design. Nor does the SQL read extreme exponents or the rarer ISO 8601 forms, which are
tested against values written by hand.
"""

from collections.abc import Sequence

from rinkhouse.operators.shred import Field
from rinkhouse.schemas import (
    DOCUMENT_FIELDS,
    GAME_FIELDS,
    PLAY_FIELDS,
    ROSTER_FIELDS,
    SEASON_FIELDS,
    TEAM_FIELDS,
)

_ISO_8601_PATTERN = (
    r"^(\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?)(Z|[+-]\d\d(:?\d\d)?)?$"
)


def parsed(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def value(json: str, path: str, data_type: str = "bigint") -> str:
    text = f"json_extract_string({json}, '$.{path}')"
    if data_type == "string":
        return text
    if data_type == "bigint":
        return f"""CASE WHEN json_type({json}, '$.{path}') = 'BOOLEAN'
            THEN ({text} = 'true')::BIGINT
            ELSE try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT) END"""
    moment = f"try_cast(regexp_extract({text}, '{_ISO_8601_PATTERN}', 1) AS TIMESTAMP)"
    return f"{moment}::DATE" if data_type == "date" else moment


def typed_columns_sql(json: str, fields: Sequence[Field]) -> str:
    return ", ".join(
        f"{value(json, f.path, f.data_type)} AS {f.column}" for f in fields
    )


def length(json: str, key: str) -> str:
    return f"coalesce(json_array_length({json}, '$.{key}'), 0)::BIGINT"


def percent(part: str, whole: str) -> str:
    return f"((2000000 * ({part}) + ({whole})) // (2 * ({whole})))::DOUBLE / 10000"


def _feed_ctes(name: str, fields: Sequence[Field]) -> str:
    key = fields[0].column
    return f"""
{name}_responses AS (SELECT *, {parsed("body")} AS j FROM {name}_feed),
{name}_pages AS (SELECT * FROM {name}_responses WHERE json_type(j, '$.data') = 'ARRAY'),
{name}_elements AS (
    SELECT response_id, retrieve_dtm, unnest(json_extract(j, '$.data[*]')) AS e,
           generate_subscripts(json_extract(j, '$.data[*]'), 1)::INT - 1 AS element_index
    FROM {name}_pages),
{name}_rows AS (
    SELECT {typed_columns_sql("e", fields)}, retrieve_dtm AS create_dtm, retrieve_dtm AS update_dtm
    FROM {name}_elements),
{name}_sightings AS (
    SELECT * FROM (SELECT DISTINCT * FROM {name}_rows) WHERE {key} IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY {key}, update_dtm) = 1),
latest_{name}_rows AS (
    SELECT * FROM {name}_rows WHERE update_dtm = (SELECT max(retrieve_dtm) FROM {name}_pages)),
latest_{name}_sightings AS (
    SELECT * FROM {name}_sightings
    WHERE update_dtm = (SELECT max(retrieve_dtm) FROM {name}_pages))"""


def merged(name: str, settled: str) -> str:
    """``merged_NAMEs``; ``settled`` compares the stored row ``t`` with the incoming row ``s``."""
    return f"""
{name}_writes AS (
    SELECT s.* REPLACE (coalesce(t.create_dtm, s.create_dtm) AS create_dtm),
           CASE WHEN t.{name}_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM latest_{name}_sightings s LEFT JOIN {name}s t ON s.{name}_id = t.{name}_id
    WHERE ({settled}) IS NOT TRUE),
merged_{name}s AS (
    SELECT * FROM {name}_writes
    UNION ALL SELECT *, 'kept' FROM {name}s ANTI JOIN {name}_writes USING ({name}_id))"""


def counter_ctes(counter: str) -> str:
    """``steps``, ``events`` and ``arrivals`` for the counter ``score`` or ``shots_on_goal``."""
    return f"""
counters AS (
    SELECT game_id, play_sort_order, play_event_id,
           play_detail_home_{counter} AS h, play_detail_away_{counter} AS a
    FROM play_by_play WHERE game_id IS NOT NULL AND coalesce(h, a) IS NOT NULL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY {PLAY_ORDER}) AS n FROM counters),
steps AS (
    SELECT now.* EXCLUDE (n), if(now.n = 1, 0, before.h) AS h0, if(now.n = 1, 0, before.a) AS a0,
           (now.h > h0) IS TRUE AS h_rose, (now.a > a0) IS TRUE AS a_rose
    FROM placed now
    LEFT JOIN placed before ON before.game_id = now.game_id AND before.n = now.n - 1),
events AS (
    SELECT *, (home_score > visiting_score) IS TRUE AS h_won,
           (visiting_score > home_score) IS TRUE AS a_won,
           h_rose AND h_won OR a_rose AND a_won AS won, if(a_rose, a, h) AS scored_point,
           (h_rose AND h > a OR a_rose AND a > h) IS TRUE AS ahead
    FROM steps JOIN games USING (game_id)),
arrivals AS (SELECT * FROM events WHERE ahead)"""


PLAY_ORDER = (
    "play_sort_order NULLS LAST, play_event_id NULLS LAST, h NULLS LAST, a NULLS LAST"
)
PLAY_ORDER_DESC = (
    "play_sort_order DESC NULLS FIRST, play_event_id DESC NULLS FIRST, h DESC, a DESC"
)
ELIGIBLE_CONDITION = "game_type IN (1, 2, 3) AND game_state_id = 7"
SAME_STATE_CONDITION = "t.game_state_id = s.game_state_id"
SEASON_CLOSED_CONDITION = (
    "t.update_dtm >= t.season_end_dtm AND s.update_dtm >= t.season_end_dtm"
)

GAME_FEED_CTES = _feed_ctes("game", GAME_FIELDS)
TEAM_FEED_CTES = _feed_ctes("team", TEAM_FIELDS)
SEASON_FEED_CTES = _feed_ctes("season", SEASON_FIELDS)

DOCUMENT_CTES = f"""
docs AS (
    SELECT *, {typed_columns_sql("j", DOCUMENT_FIELDS)}
    FROM (SELECT document_id, retrieve_dtm, {parsed("play_by_play_json")} AS j
          FROM staged_documents)),
raw_plays AS (SELECT * EXCLUDE (j), unnest(json_extract(j, '$.plays[*]')) AS e FROM docs),
raw_spots AS (SELECT * EXCLUDE (j), unnest(json_extract(j, '$.rosterSpots[*]')) AS e FROM docs),
pending AS (SELECT * FROM games ANTI JOIN docs USING (game_id) WHERE {ELIGIBLE_CONDITION})"""

SHREDDED_CTES = f"""{DOCUMENT_CTES},
shredded_plays AS (SELECT * EXCLUDE (e), {typed_columns_sql("e", PLAY_FIELDS)} FROM raw_plays),
shredded_spots AS (SELECT game_id, {typed_columns_sql("e", ROSTER_FIELDS)}, retrieve_dtm FROM raw_spots)"""

BATCH_ELEMENTS_CTE = f"""
batch_elements AS (
    SELECT {value("e", "id")} AS game_id, batch_id, element_index, retrieve_dtm,
           {length("e", "plays")} AS play_count
    FROM (SELECT batch_id, retrieve_dtm, unnest(items) AS e,
                 generate_subscripts(items, 1)::INT - 1 AS element_index
          FROM (SELECT *, json_extract({parsed("play_by_play_json")}, '$[*]') AS items
                FROM fetched_batches)))"""

REPLIES_CTE = f"""
replies AS (
    SELECT *, {value("j", "id")} AS returned_id, {length("j", "plays")} AS play_count,
           (http_status = 200 AND returned_id = game_id) IS TRUE AS accepted
    FROM (SELECT *, {parsed("body")} AS j FROM source_replies))"""

FULL_SCORES_CTE = """
scores AS (
    SELECT *, play_detail_home_score AS h, play_detail_away_score AS a
    FROM play_by_play WHERE h IS NOT NULL AND a IS NOT NULL)"""

WIN_COUNT_COLUMNS = f"""count(*) FILTER (won) AS won_cnt, count(*) FILTER (NOT won) AS no_won_cnt,
    {percent("won_cnt", "count(*)")} AS win_pct"""


def batch_plan_sql(games: str) -> str:
    return f"""
SELECT batch_no, count(*) AS game_count,
       min(game_id) AS first_game_id, max(game_id) AS last_game_id,
       string_agg(game_id::VARCHAR, ',' ORDER BY game_id) AS game_ids
FROM (SELECT game_id, (row_number() OVER (ORDER BY game_id) + 99) // 100 AS batch_no FROM {games})
GROUP BY batch_no"""


def key_positions_sql(source: str, json: str, path: str) -> str:
    return f"""
WITH {DOCUMENT_CTES}
SELECT key, min(place) AS min_index, max(place) AS max_index
FROM (SELECT unnest(keys) AS key, generate_subscripts(keys, 1)::INT - 1 AS place
      FROM (SELECT list_sort(json_keys({json}, '{path}')) AS keys FROM {source}))
GROUP BY key ORDER BY min_index, max_index DESC, key"""
