"""Small synthetic tables with low-cardinality columns, so ties, nulls and duplicates are common."""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rinkhouse.schemas import DOCUMENT_JSON_COLUMN, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
# 02:30 on March 10 falls in the North American DST gap.
_TIMESTAMPS = [datetime(2024, 3, day, 2, 30) for day in range(8, 13)]
_STRING_VALUES = ["", "a", "A", "￮", "\U0001f3d2"]
_COLUMN_VALUES = {
    "game_id": range(14),
    "game_date": [timestamp.date() for timestamp in _TIMESTAMPS],
    "game_state_id": [7, 7, 7, 7, 1],
    "game_type": [1, 2, 2, 2, 3, 9],
    "period": [3, 4],
    "period_type": ["REG", "REG", "SO"],
    "play_period_type": ["REG", "REG", "SO"],
    "play_type_description_key": (
        "goal goal Goal shot-on-goal missed-shot blocked-shot penalty penalty hit".split()
    ),
    "play_time_in_period": [
        "00:00",
        "01:59",
        "02:00",
        "02:01",
        "19:00",
        "99:59",
        "1:00",
    ],
    "play_situation_code": [-1, 0, 651, 1451, 1551, 1551, 10_000],
    "play_detail_x_coordinate": [-6, -5, -1, 0, 4, 5],
    "play_detail_y_coordinate": [-6, -5, -1, 0, 4, 5],
}


def write_high_collision_tables(target_dir: Path, seed: int = 3) -> None:
    gen = _RandomDataGenerator(seed)
    tables = {
        "game_feed": gen.landed(
            "response_id", "body", lambda: {"data": gen.some(gen.game)}
        ),
        "team_feed": gen.landed(
            "response_id", "body", lambda: {"data": gen.some(gen.team)}
        ),
        "season_feed": gen.landed(
            "response_id", "body", lambda: {"data": gen.some(gen.season)}
        ),
        "staged_documents": gen.landed(
            "document_id", DOCUMENT_JSON_COLUMN, gen.document
        ),
        "fetched_batches": gen.landed(
            "batch_id", DOCUMENT_JSON_COLUMN, lambda: gen.some(gen.document)
        ),
        "source_replies": [
            gen.reply(n, attempt) for n in range(50) for attempt in range(7)
        ],
        "games": [gen.row("games") | {"game_id": n} for n in range(1, 80)],
        "teams": [gen.row("teams") for _ in range(9)],
        "seasons": [gen.row("seasons") | {"season_id": n} for n in (1, 2, 3)],
        "play_by_play": [gen.row("play_by_play") for _ in range(900)],
        "game_roster": [gen.row("game_roster") for _ in range(150)],
        "game_endings": [gen.ending() for _ in range(40)],
        "gameday_documents": gen.landed(
            "document_id", DOCUMENT_JSON_COLUMN, gen.document
        ),
        "paged_game_feed": [gen.page(n) for n in range(60)],
    }
    for name, rows in tables.items():
        fields = [
            (c, _ARROW_TYPES[dtype])
            for c, dtype in TABLE_SCHEMAS[name].items()
            if c in rows[0]
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            target_dir / f"{name}.parquet",
        )


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return self.choice([None, *values, *values])

    def some(self, factory):
        return [
            factory() if self.random() < 0.95 else None
            for _ in range(self.randrange(7))
        ]

    def text(self, value):
        return json.dumps(value) if self.random() < 0.9 else self.choice([None, "{"])

    def landed(self, id_column, json_column, factory):
        return [
            {
                id_column: n,
                json_column: self.text(factory()),
                "retrieve_dtm": self.choice(_TIMESTAMPS),
            }
            for n in range(16)
        ]

    def row(self, table_name):
        def generate_value(column, dtype):
            int_values = range(8 if "player" in column else 4)
            default_values = {
                "string": _STRING_VALUES,
                "timestamp_ntz": _TIMESTAMPS,
            }.get(dtype, int_values)
            return self.maybe(_COLUMN_VALUES.get(column, default_values))

        audit_fields = {
            "create_dtm": self.choice(_TIMESTAMPS),
            "update_dtm": self.choice(_TIMESTAMPS),
        }
        return {
            column: generate_value(column, dtype)
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        } | audit_fields

    def game(self):
        result = {"gameStateId": self.maybe([7, 7, 1]), "homeScore": self.maybe([0, 1])}
        return {
            "id": self.maybe(range(60)),
            "gameType": 2,
            "visitingScore": 0,
            **result,
        }

    def ending(self):
        return {"game_id": self.randrange(25), "end_dtm": self.maybe(_TIMESTAMPS)}

    def page(self, response_id):
        return {
            "response_id": response_id,
            "list_id": self.randrange(3),
            "page_offset": self.randrange(-2, 16),
            "list_total": self.randrange(15),
            "body": self.text({"data": self.some(self.game)}),
            "retrieve_dtm": self.choice(_TIMESTAMPS),
        }

    def team(self):
        return {"id": self.maybe(range(3)), "fullName": self.maybe(_STRING_VALUES)}

    def season(self):
        end_date = self.maybe([timestamp.isoformat() for timestamp in _TIMESTAMPS])
        return {
            "id": self.maybe(range(8)),
            "endDate": end_date,
            "rowInUse": self.maybe([0, 1]),
        }

    def play(self):
        scores = {side: self.maybe(range(3)) for side in ("homeScore", "awayScore")}
        return {
            "sortOrder": self.maybe(range(3)),
            "eventId": self.maybe([1, 2]),
            "details": scores,
        }

    def document(self, game_id=None):
        game_id = self.randrange(25) if game_id is None else game_id
        roster_spots = self.some(lambda: {"playerId": self.maybe(range(3))})
        raw_id = self.maybe([game_id, game_id, str(game_id)])
        return {
            "id": raw_id,
            "plays": self.some(self.play),
            "rosterSpots": roster_spots,
        }

    def reply(self, game_id, attempt):
        return {
            "game_id": game_id,
            "attempt": attempt,
            "http_status": self.maybe([200, 200, 429, 500]),
            "body": self.text(self.document(self.choice([game_id, game_id, None]))),
            "retrieve_dtm": self.choice(_TIMESTAMPS),
        }
