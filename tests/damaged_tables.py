"""Copies of a dataset injected with every kind of data quality issue that its tables allow."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SOURCE_TABLES

_JSON_COLUMNS = ("body", "play_by_play_json")
_NON_NULLABLE_COLUMNS = ("retrieve_dtm", "create_dtm", "update_dtm", "attempt")
_NON_NULLABLE_COLUMNS += ("list_id", "page_offset", "list_total")
_KEYLESS_TABLES = ("teams", "play_by_play", "game_roster", "game_endings")
_EDGE_CASE_VALUES = (
    None,
    True,
    "n/a",
    "",
    "007",
    -2.5,
    0.5,
    [],
    {},
    [None, {"x": 1}],
    "2024-02-30",
)
_EDGE_CASE_KEYS = ("Id", "a.b", "", "é", "\uffee", "\U0001f3d2")


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    for name in SOURCE_TABLES:
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")


def write_corrupted_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for name in SOURCE_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        columns = table.column_names[0 if name in _KEYLESS_TABLES else 1 :]
        if name in _KEYLESS_TABLES:
            rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 4)]
        for row in rows:
            for column in columns:
                row[column] = _corrupt_cell(column, row, rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _corrupt_cell(
    column: str, row: dict, rows: list[dict], rng: random.Random
) -> object:
    random_value = rng.random()
    if random_value < 0.03:
        return row[column] if column in _NON_NULLABLE_COLUMNS else None
    if random_value < 0.06 and column != "attempt":
        return rng.choice(rows)[column]
    if column in _JSON_COLUMNS and row[column]:
        try:
            return json.dumps(_corrupt_json(json.loads(row[column]), rng))
        except json.JSONDecodeError:
            pass
    return row[column]


def _corrupt_json(value: object, rng: random.Random) -> object:
    if rng.random() < 0.02:
        return rng.choice(_EDGE_CASE_VALUES)
    if isinstance(value, list):
        duplicates = [element for element in value if rng.random() < 0.03]
        return [_corrupt_json(element, rng) for element in value + duplicates]
    if isinstance(value, dict) and len(value) > 1:
        extra_fields = {rng.choice(_EDGE_CASE_KEYS): 1} if rng.random() < 0.03 else {}
        retained_fields = {
            key: child for key, child in value.items() if rng.random() > 0.01
        }
        return extra_fields | {
            key: _corrupt_json(child, rng) for key, child in retained_fields.items()
        }
    return value
