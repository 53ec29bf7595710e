"""Test helpers for building small DataFrames and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from rinkhouse import Warehouse
from rinkhouse.schemas import (
    AWAY_SCORE,
    DOCUMENT_JSON_COLUMN,
    HOME_SCORE,
    RAW_TABLE_SCHEMAS,
    TABLE_SCHEMAS,
)
from rinkhouse.sources.tables import Table, create_local_df

TYPED_TABLES = (
    "games",
    "teams",
    "seasons",
    "play_by_play",
    "game_roster",
    "game_endings",
)
SOURCE_TABLES = (*RAW_TABLE_SCHEMAS, *TYPED_TABLES)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def create_table_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema. Audit timestamps default to day(1), other columns to null."""
    schema = TABLE_SCHEMAS[table]
    defaults = dict.fromkeys(("create_dtm", "update_dtm", "retrieve_dtm"), day(1))
    values = []
    for row in rows:
        assert row.keys() <= schema.keys()
        values.append([(defaults | row).get(name) for name in schema])
    return create_local_df(spark, values, schema)


def append_rows(warehouse: Warehouse, table: str, rows: Iterable[dict]) -> None:
    warehouse.table(table).append(
        create_table_df(warehouse.spark, table, rows).coalesce(1)
    )


def make_response(response_id: int, retrieved_at: datetime, *records: object) -> dict:
    body = json.dumps({"data": records})
    return {"response_id": response_id, "body": body, "retrieve_dtm": retrieved_at}


def staged(document_id: int, document: object, retrieved_at: datetime = day(1)) -> dict:
    json_text = (
        document
        if document is None or isinstance(document, str)
        else json.dumps(document)
    )
    return {
        "document_id": document_id,
        DOCUMENT_JSON_COLUMN: json_text,
        "retrieve_dtm": retrieved_at,
    }


def make_finished_game(
    game_id: int,
    home_score: int | None,
    visiting_score: int | None,
    **overrides: object,
) -> dict:
    """Build a row for a finished regular-season game between teams 1 and 2."""
    return {
        "game_id": game_id,
        "season_id": 1,
        "game_type": 2,
        "game_state_id": 7,
        "home_team_id": 1,
        "visiting_team_id": 2,
        "home_score": home_score,
        "visiting_score": visiting_score,
    } | overrides


def goals(game_id: int | None, *scores: tuple[int | None, int | None]) -> list[dict]:
    """Build one play row per (home, away) running score, in the given order."""
    return [
        {
            "game_id": game_id,
            "play_sort_order": 10 * n,
            HOME_SCORE: home,
            AWAY_SCORE: away,
        }
        for n, (home, away) in enumerate(scores, 1)
    ]


def walk_json(value: object, path: str = "$") -> Iterator[tuple[str, str]]:
    """Recursively yield the path and JSON type of a value and all its nested values."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, type_names.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk_json(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from walk_json(element, f"{path}[]")


def in_order(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order((df.select(*columns) if columns else df).collect())


def get_row_groups(rows: DataFrame) -> list[pq.RowGroupMetaData]:
    """Return the Parquet row group metadata of the DataFrame's input files."""
    file_metadata = [pq.read_metadata(urlsplit(uri).path) for uri in rows.inputFiles()]
    return [
        metadata.row_group(n)
        for metadata in file_metadata
        for n in range(metadata.num_row_groups)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB query, comparing doubles with a tolerance."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    normalize = list if ordered else in_order
    actual_rows = normalize(actual_df.collect())
    expected_rows = normalize(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(table: str, write: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or after) the nth write to the table and assert that the block raises it."""
    write_counter = count(1)
    original_write = Table._write

    def failing_write(self: Table, *args: object) -> DataFrame:
        if not self.path.endswith(f"warehouse/{table}") or next(write_counter) != write:
            return original_write(self, *args)
        if after:
            original_write(self, *args)
        raise SimulatedJobFailure("stopped on purpose")

    with patch.object(Table, "_write", failing_write):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
