"""Tests for JSON parsing, casting, shredding and profiling. All malformed input is synthetic."""

import json
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rinkhouse.loads.plays import play_rows, roster_rows
from rinkhouse.operators.shred import Field, parse_json_column, shred
from rinkhouse.quality.documents import profile_keys_at_path, profile_json_paths
from rinkhouse.schemas import PLAY_FIELDS, TABLE_SCHEMAS
from rinkhouse.sources.tables import create_local_df
from tests.support import (
    day,
    create_table_df,
    in_order,
    get_physical_plan,
    collect_sorted_rows,
    staged,
    walk_json,
)

CAST_CASES = {
    "bigint": {
        "7": 7,
        '"0651"': 651,
        "2.5": 3,
        "-2.5": -3,
        '"-2.49"': -2,
        "25e-1": 3,
        '"25e-1"': 3,
        '"5e-1"': 1,
        '"1e-999999999"': 0,
        '"-1\\u0065-99999999999"': 0,
        "1e-999999999": 0,
        '"0e999999999"': 0,
        '"1e2147483647"': None,
        '"1e-999999999d"': None,
        '"0.49999999999999999999"': 0,
        '"9223372036854775807"': 2**63 - 1,
        '"NaN"': None,
        "true": 1,
        "false": 0,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        '"true"': None,
        '"2 min"': None,
        '""': None,
        "[1]": None,
        "null": None,
    },
    "string": {
        r'" Zoë "': " Zoë ",
        "12": "12",
        "true": "true",
        '{"a": [1, null]}': '{"a":[1,null]}',
        '"null"': "null",
        "null": None,
    },
    "timestamp_ntz": {
        '"2024-03-10T02:30:00"': datetime(2024, 3, 10, 2, 30),
        '"2024-03-10T23:30:00-05:00"': datetime(2024, 3, 10, 23, 30),
        '"2024-03-10T23:30:00.25Z"': datetime(2024, 3, 10, 23, 30, 0, 250000),
        '"2024-03-10T23:30"': datetime(2024, 3, 10, 23, 30),
        '"2024-03-10"': datetime(2024, 3, 10),
        '"20240301"': datetime(2024, 3, 1),
        '"20240301T190000"': datetime(2024, 3, 1, 19),
        '"20240301T1905-0500"': datetime(2024, 3, 1, 19, 5),
        '"2024-03-01T19"': datetime(2024, 3, 1, 19),
        '"2024-03-01T19:00:00,5"': datetime(2024, 3, 1, 19, 0, 0, 500000),
        '"2024-03-01 19:00:59.9999999"': datetime(2024, 3, 1, 19, 0, 59, 999999),
        '"2024-03-01T19,25"': datetime(2024, 3, 1, 19, 15),
        '"2024-02-29T24:00"': datetime(2024, 3, 1),
        '"2024-061"': datetime(2024, 3, 1),
        '"2020-W53-7T01"': datetime(2021, 1, 3, 1),
        '"2021-W53-1"': None,
        '"2023-366"': None,
        '"2024-00-10"': None,
        '"2024-03-01T24:01"': None,
        "20240301": None,
        '"2024-02-30"': None,
        '"2024"': None,
        '"to be set"': None,
        "1700000000": None,
    },
    "date": {
        '"2024-03-10"': date(2024, 3, 10),
        '"2024-03-10T23:30:00-05:00"': date(2024, 3, 10),
        '"2024-03-10 or later"': None,
        "2024": None,
    },
}


def create_text_df(spark, *values):
    return create_local_df(
        spark, list(enumerate(values)), {"n": "int", "text": "string"}
    )


def documents(spark, *values):
    return create_table_df(
        spark, "staged_documents", (staged(n, value) for n, value in enumerate(values))
    )


def shredded(spark, values, data_type, strict):
    parsed_df, array = parse_json_column(
        create_text_df(spark, *(f'[{{"v": {value}}}]' for value in values)), "text"
    )
    shredded_df = shred(
        parsed_df, array, [Field("value", "v", data_type)], ["n"], strict
    )
    return [value for _, value in collect_sorted_rows(shredded_df)]


@pytest.mark.parametrize("data_type", CAST_CASES)
def test_lenient_casts(spark, data_type):
    cases = CAST_CASES[data_type]
    assert shredded(spark, cases, data_type, strict=False) == list(cases.values())


@pytest.mark.parametrize("data_type", CAST_CASES)
def test_strict_casts_match_lenient_casts_for_valid_values(spark, data_type):
    cases = {
        raw: value for raw, value in CAST_CASES[data_type].items() if value is not None
    }
    cases["null"] = None
    assert shredded(spark, cases, data_type, strict=True) == list(cases.values())


def test_strict_cast_error_includes_column_and_value(spark):
    with pytest.raises(
        SparkRuntimeException, match='Cannot read value as bigint from "2 min"'
    ):
        shredded(spark, ["1", '"2 min"'], "bigint", strict=True)


def test_id_with_large_negative_exponent_casts_to_zero(spark):
    source_df = documents(
        spark, {"id": "1e-999999999", "plays": [{"eventId": "1e-999999999"}]}
    )
    assert collect_sorted_rows(play_rows(source_df), "game_id", "play_event_id") == [
        (0, 0)
    ]


def test_is_readable_requires_single_well_formed_json_value(spark):
    valid = ['{"id": 1}', ' {\n"id" : 1}\n', "null", "[]", "3", '"text"']
    invalid = [
        None,
        "",
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1}]',
        "1, 2",
    ]
    invalid += [
        '{"id": 1, "id": 1}',
        '{"a": {"b": 1, "b": 2}}',
        "{'id': 1}",
        "[1,]",
        "NaN",
    ]
    parsed_df, value = parse_json_column(
        create_text_df(spark, *valid, *invalid), "text"
    )
    actual = [
        is_readable
        for _, is_readable in collect_sorted_rows(
            parsed_df.select("n", value.is_readable())
        )
    ]
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_key_lookup_handles_special_characters_and_case(spark):
    keys = ["a.b", "", 'it\'s "odd"?', "é", "A", "a"]
    parsed_df, value = parse_json_column(
        create_text_df(spark, json.dumps({key: n for n, key in enumerate(keys)})),
        "text",
    )
    actual = parsed_df.select(
        F.array(*(value[key].cast("bigint") for key in keys))
    ).first()[0]
    assert actual == list(range(len(keys)))


def test_each_play_field_maps_to_its_column(spark):
    play, expected = {}, {}
    for n, field in enumerate(PLAY_FIELDS):
        *parents, key = field.keys
        target = play.setdefault(parents[0], {}) if parents else play
        target[key] = expected[field.column] = (
            n if field.data_type == "bigint" else f"text {n}"
        )
    period_descriptor = {"number": 104, "otPeriods": 101, "periodType": "OT"}
    source_df = documents(
        spark, {"id": "9", "periodDescriptor": period_descriptor, "plays": [play]}
    )
    plays_df = play_rows(source_df, as_of=day(5))
    assert plays_df.dtypes == list(TABLE_SCHEMAS["play_by_play"].items())
    root_fields = {
        "game_id": 9,
        "period_num": 104,
        "ot_periods": 101,
        "period_type": "OT",
    }
    assert plays_df.first().asDict() == root_fields | expected | {
        "create_dtm": day(1),
        "update_dtm": day(5),
    }


@pytest.mark.parametrize("strict", [False, True])
def test_malformed_elements_yield_null_fields_and_malformed_arrays_yield_no_rows(
    spark, strict
):
    malformed_plays = [
        None,
        5,
        [],
        {"details": "none"},
        {"SortOrder": 1, "details": {"xcoord": 1}},
    ]
    source_df = documents(
        spark,
        {"id": 1, "plays": malformed_plays},
        {
            "id": 2,
            "plays": [],
            "rosterSpots": [{"firstName": {"fr": "Zoé"}, "playerId": 8}],
        },
        {"id": 3, "plays": {"sortOrder": 1}},
        {"plays": [{"sortOrder": 4}]},
        [{"id": 5, "plays": [{}]}],
        '{"id": 6, "plays": [{}',
        None,
    )
    plays_df = play_rows(source_df, strict=strict)
    columns = ("game_id", "play_sort_order", "play_detail_x_coordinate")
    assert collect_sorted_rows(plays_df, *columns) == [(1, None, None)] * 5 + [
        (None, 4, None)
    ]
    roster_df = roster_rows(source_df, strict=strict)
    assert collect_sorted_rows(
        roster_df, "game_id", "player_id", "player_first_name"
    ) == [(2, 8, None)]


def test_shredding_parses_once_without_shuffle_or_python_udfs(spark, league):
    source_df = spark.read.parquet(f"{league}/staged_documents.parquet")
    plan = get_physical_plan(
        play_rows(source_df).filter("game_id > 0 AND play_sort_order > 0")
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_key_positions_follow_code_point_order(spark):
    source_df = documents(
        spark, {"c": 1, "a": None}, {"b": 1, "c": 1, "a": 1}, [{"z": 1}]
    )
    assert profile_keys_at_path(source_df).collect() == [
        ("a", 0, 0),
        ("c", 1, 2),
        ("b", 1, 1),
    ]
    source_df = documents(spark, {"\U0001f3d2": 1, "￮": 1, "a": 1, "Z": 1})
    assert [row.key for row in profile_keys_at_path(source_df).collect()] == [
        "Z",
        "a",
        "￮",
        "\U0001f3d2",
    ]


json_values = st.recursive(
    st.sampled_from([None, True, 0, -2.5, 1e300, "", "12"]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(
        st.sampled_from(["a", "A", "b", "a.b", "a[]", ""]), children, max_size=3
    ),
    max_leaves=20,
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(json_values, min_size=20, max_size=30))
def test_path_profile_matches_recursive_traversal_at_any_depth(spark, values):
    nested = values[:5]
    for level in range(11):
        nested = [nested, nested] if level % 4 == 0 else {"in": nested, "empty": {}}
    values = [*values, nested]
    occurrences = Counter(path_key for value in values for path_key in walk_json(value))
    document_counts = Counter(
        path_key for value in values for path_key in set(walk_json(value))
    )
    expected = in_order(
        (*path_key, occurrences[path_key], document_counts[path_key])
        for path_key in occurrences
    )
    assert (
        collect_sorted_rows(
            profile_json_paths(documents(spark, *map(json.dumps, values)))
        )
        == expected
    )
