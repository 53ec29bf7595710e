"""Table schemas and the mappings from JSON keys to curated columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

from rinkhouse.operators.shred import Field
from rinkhouse.sources.tables import ColumnTypes

# Each field gives a column name, source JSON key and type (bigint by default), in table order.
# Odd spellings such as presason_start_dtm and preseasonStartdate match the published names.

GAME_FIELDS = (
    Field("game_id", "id"),
    Field("season_id", "season"),
    Field("eastern_start_dtm", "easternStartTime", "timestamp_ntz"),
    Field("game_date", "gameDate", "date"),
    Field("game_num", "gameNumber"),
    Field("game_state_id", "gameStateId"),
    Field("game_scheduled_state_id", "gameScheduleStateId"),
    Field("game_type", "gameType"),
    Field("period", "period"),
    Field("home_score", "homeScore"),
    Field("home_team_id", "homeTeamId"),
    Field("visiting_score", "visitingScore"),
    Field("visiting_team_id", "visitingTeamId"),
)

TEAM_FIELDS = (
    Field("team_id", "id"),
    Field("team_name", "fullName", "string"),
    Field("franchise_id", "franchiseId"),
    Field("league_id", "leagueId"),
    Field("team_raw_tricode", "rawTricode", "string"),
    Field("team_tricode", "triCode", "string"),
)

SEASON_FIELDS = (
    Field("season_id", "id"),
    Field("formatted_season_id", "formattedSeasonId", "string"),
    Field("all_star_game_in_use", "allStarGameInUse"),
    Field("conferences_in_use", "conferencesInUse"),
    Field("divisions_in_use", "divisionsInUse"),
    Field("season_end_dtm", "endDate", "timestamp_ntz"),
    Field("entry_draft_in_use", "entryDraftInUse"),
    Field(
        "minimum_playoff_minutes_for_goalie_stats_leaders",
        "minimumPlayoffMinutesForGoalieStatsLeaders",
    ),
    Field(
        "minimum_regular_games_for_goalie_stats_leaders",
        "minimumRegularGamesForGoalieStatsLeaders",
    ),
    Field("cup_owner", "cupOwner"),
    Field("num_of_games", "numberOfGames"),
    Field("olympics_participation", "olympicsParticipation"),
    Field("point_for_ot_loss_in_us", "pointForOTLossInUse"),
    Field("presason_start_dtm", "preseasonStartdate", "timestamp_ntz"),
    Field("regular_season_end_dtm", "regularSeasonEndDate", "timestamp_ntz"),
    Field("row_in_use", "rowInUse"),
    Field("season_ordinal_num", "seasonOrdinal"),
    Field("season_start_dtm", "startDate", "timestamp_ntz"),
    Field("supplemental_draft_in_use", "supplementalDraftInUse"),
    Field("ties_in_use", "tiesInUse"),
    Field("total_playoff_games", "totalPlayoffGames"),
    Field("total_regular_season_games", "totalRegularSeasonGames"),
    Field("wildcard_in_use", "wildcardInUse"),
)

# Top-level fields of a game document. The period fields describe the game's final period.
DOCUMENT_ID = Field("game_id", "id")
DOCUMENT_FIELDS = (
    DOCUMENT_ID,
    Field("period_num", "periodDescriptor.number"),
    Field("ot_periods", "periodDescriptor.otPeriods"),
    Field("period_type", "periodDescriptor.periodType", "string"),
)

PLAYS_KEY = "plays"
PLAY_FIELDS = (
    Field("play_sort_order", "sortOrder"),
    Field("play_time_in_period", "timeInPeriod", "string"),
    Field("play_period_num", "periodDescriptor.number"),
    Field("play_ot_periods", "periodDescriptor.otPeriods"),
    Field("play_period_type", "periodDescriptor.periodType", "string"),
    Field("play_type_code", "typeCode"),
    Field("play_home_team_defending_side", "homeTeamDefendingSide", "string"),
    Field("play_type_description_key", "typeDescKey", "string"),
    Field("play_situation_code", "situationCode"),
    Field("play_event_id", "eventId"),
    Field("play_time_remaining", "timeRemaining", "string"),
    Field("play_detail_away_shots_on_goal", "details.awaySOG"),
    Field("play_detail_home_shots_on_goal", "details.homeSOG"),
    Field("play_detail_committed_by_player_id", "details.committedByPlayerId"),
    Field("play_detail_assist1_player_id", "details.assist1PlayerId"),
    Field("play_detail_assist2_player_id", "details.assist2PlayerId"),
    Field("play_detail_description_key", "details.descKey", "string"),
    Field("play_detail_reason", "details.reason", "string"),
    Field("play_detail_away_score", "details.awayScore"),
    Field("play_detail_home_score", "details.homeScore"),
    Field("play_detail_event_owner_team_id", "details.eventOwnerTeamId"),
    Field("play_detail_assist1_player_total", "details.assist1PlayerTotal"),
    Field("play_detail_assist2_player_total", "details.assist2PlayerTotal"),
    Field("play_detail_hitting_player_id", "details.hittingPlayerId"),
    Field("play_detail_hittee_player_id", "details.hitteePlayerId"),
    Field("play_detail_secondary_reason", "details.secondaryReason", "string"),
    Field("play_detail_player_id", "details.playerId"),
    Field("play_detail_duration", "details.duration"),
    Field("play_detail_goalie_in_net_id", "details.goalieInNetId"),
    Field("play_detail_drawn_by_player_id", "details.drawnByPlayerId"),
    Field("play_detail_winning_player_id", "details.winningPlayerId"),
    Field("play_detail_losing_player_id", "details.losingPlayerId"),
    Field("play_detail_x_coordinate", "details.xCoord"),
    Field("play_detail_y_coordinate", "details.yCoord"),
    Field("play_detail_served_by_player_id", "details.servedByPlayerId"),
    Field("play_detail_type_code", "details.typeCode", "string"),
    Field("play_detail_shooting_player_id", "details.shootingPlayerId"),
    Field("play_detail_scoring_player_id", "details.scoringPlayerId"),
    Field("play_detail_scoring_player_total", "details.scoringPlayerTotal"),
    Field("play_detail_shot_type", "details.shotType", "string"),
    Field("play_detail_zone_code", "details.zoneCode", "string"),
)

ROSTER_KEY = "rosterSpots"
ROSTER_FIELDS = (
    Field("player_id", "playerId"),
    Field("player_first_name", "firstName.default", "string"),
    Field("player_headshot", "headshot", "string"),
    Field("player_last_name", "lastName.default", "string"),
    Field("player_position_code", "positionCode", "string"),
    Field("player_sweater_number", "sweaterNumber"),
    Field("team_id", "teamId"),
)

# Source feed codes for game types and the finished game state.
PRESEASON, REGULAR_SEASON, PLAYOFFS = 1, 2, 3
FINISHED_STATE_ID = 7

LEAGUE_GAME_TYPES = (PRESEASON, REGULAR_SEASON, PLAYOFFS)
COMPETITIVE_GAME_TYPES = (REGULAR_SEASON, PLAYOFFS)

DOCUMENT_JSON_COLUMN = "play_by_play_json"


def _curated_schema(fields: Sequence[Field]) -> ColumnTypes:
    audit_columns = {"create_dtm": "timestamp_ntz", "update_dtm": "timestamp_ntz"}
    return {field.column: field.data_type for field in fields} | audit_columns


_RETRIEVE_DTM_SCHEMA = {"retrieve_dtm": "timestamp_ntz"}
_RESPONSE_SCHEMA = {"response_id": "bigint", "body": "string", **_RETRIEVE_DTM_SCHEMA}
_STAGED_PAGE_SCHEMA = {
    "response_id": "bigint",
    "elements": "variant",
    **_RETRIEVE_DTM_SCHEMA,
}
# staged_game_id duplicates the id in the JSON. It is null for documents staged by other tools.
_STAGED_DOCUMENT_SCHEMA = {
    "document_id": "bigint",
    DOCUMENT_JSON_COLUMN: "string",
    **_RETRIEVE_DTM_SCHEMA,
    "staged_game_id": "bigint",
}

RAW_TABLE_SCHEMAS: dict[str, ColumnTypes] = {
    "game_feed": _RESPONSE_SCHEMA,
    "team_feed": _RESPONSE_SCHEMA,
    "season_feed": _RESPONSE_SCHEMA,
    "fetched_batches": {
        "batch_id": "bigint",
        DOCUMENT_JSON_COLUMN: "string",
        **_RETRIEVE_DTM_SCHEMA,
    },
    "paged_game_feed": {
        **dict.fromkeys(
            ("response_id", "list_id", "page_offset", "list_total"), "bigint"
        ),
        **_RESPONSE_SCHEMA,
    },
    "staged_documents": _STAGED_DOCUMENT_SCHEMA,
    "gameday_documents": _STAGED_DOCUMENT_SCHEMA,
    "source_replies": {
        "game_id": "bigint",
        "attempt": "bigint",
        "http_status": "bigint",
        "body": "string",
        **_RETRIEVE_DTM_SCHEMA,
    },
}

TABLE_SCHEMAS: dict[str, ColumnTypes] = {
    **RAW_TABLE_SCHEMAS,
    "staged_games": _STAGED_PAGE_SCHEMA,
    "staged_teams": _STAGED_PAGE_SCHEMA,
    "staged_seasons": _STAGED_PAGE_SCHEMA,
    "document_origins": {
        "game_id": "bigint",
        "batch_id": "bigint",
        "element_index": "int",
        **_RETRIEVE_DTM_SCHEMA,
        "play_count": "bigint",
    },
    "games": _curated_schema(GAME_FIELDS),
    "teams": _curated_schema(TEAM_FIELDS),
    "seasons": _curated_schema(SEASON_FIELDS),
    "play_by_play": _curated_schema(DOCUMENT_FIELDS + PLAY_FIELDS),
    "game_roster": _curated_schema((DOCUMENT_ID, *ROSTER_FIELDS)),
    "game_endings": {"game_id": "bigint", "end_dtm": "timestamp_ntz"},
    "live_win_rates": {
        "scored_point": "bigint",
        "won_cnt": "bigint",
        "no_won_cnt": "bigint",
        "win_pct": "double",
    },
}

# Tables that store a full game document in each row.
LARGE_ROW_TABLES = ("staged_documents", "document_archive")

# Tables partitioned by key range, so a few games can be read or replaced without touching the rest.
RANGE_PARTITIONED_TABLES = (
    "games",
    "play_by_play",
    "game_roster",
    "streamed_games",
    "streamed_scores",
)

# Aliases for commonly used play columns.
HOME_SCORE, AWAY_SCORE = SCORES = ("play_detail_home_score", "play_detail_away_score")
SHOT_COUNT_COLUMNS = (
    "play_detail_home_shots_on_goal",
    "play_detail_away_shots_on_goal",
)
COORDINATE_COLUMNS = ("play_detail_x_coordinate", "play_detail_y_coordinate")
SCORER_COLUMN = "play_detail_scoring_player_id"
ASSIST_COLUMNS = ("play_detail_assist1_player_id", "play_detail_assist2_player_id")
PLAY_TYPE_COLUMN = "play_type_description_key"
OWNER_TEAM_COLUMN = "play_detail_event_owner_team_id"
PLAY_ORDER_COLUMNS = ("play_sort_order", "play_event_id")
PLAY_KEY_COLUMNS = ("game_id", *PLAY_ORDER_COLUMNS)


def is_finished(
    game_types: Sequence[int] = LEAGUE_GAME_TYPES, state_id: int = FINISHED_STATE_ID
) -> Column:
    """Return a predicate matching games with one of ``game_types`` and the given state."""
    return col("game_type").isin(list(game_types)) & (col("game_state_id") == state_id)
