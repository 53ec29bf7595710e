"""Test every plan on full datasets: unmodified, corrupted, tie-heavy and empty."""

import json
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from rinkhouse import Warehouse
from rinkhouse.loads.plays import play_rows, roster_rows
from rinkhouse.plans import catalog, loads, loads_sql, quality, quality_sql, raw_views
from tests.damaged_tables import write_corrupted_tables, write_empty_tables
from tests.support import assert_matches_sql, day, connect_duckdb, collect_sorted_rows

PLANS = catalog()
REFERENCE_SQL = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(import_module(f"{plan.__module__}_sql"), name.upper(), None))
}
ORDERED_PLANS = {
    "first_load_to_win_rate",
    "first_to_n_win_rate",
    "games_latest_first",
    "preview_documents",
    "profile_detail_keys",
    "profile_play_keys",
    "profile_root_keys",
    "profile_roster_keys",
}


@pytest.fixture(scope="module")
def empty_tables(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def damaged_tables(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_tables(data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(
    scope="module",
    params=["league", "damaged_tables", "crowded_tables", "empty_tables"],
)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> dict[str, Future]:
    """Compare the selected plans to their SQL concurrently, since one small query leaves cores idle."""

    def compare_plan(name):
        assert_matches_sql(
            PLANS[name](spark, data_dir),
            REFERENCE_SQL[name],
            data_dir,
            name in ORDERED_PLANS,
        )

    selected_plans = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(compare_plan, name)
            for name in REFERENCE_SQL
            if name in selected_plans
        }


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(PLANS.keys() - REFERENCE_SQL.keys()))
def test_plan_without_sql_runs_on_empty_tables(spark, empty_tables, name):
    expected_rows = 47 if name == "approx_play_column_profile" else 0
    assert len(PLANS[name](spark, empty_tables).collect()) == expected_rows


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (loads.shred_plays, loads_sql.SHRED_PLAYS_UNSTAMPED),
        (loads.shred_roster, loads_sql.SHRED_ROSTER_UNSTAMPED),
    ],
    ids=["plays", "roster"],
)
def test_rebuild_matches_reference_sql_with_fixed_timestamp(spark, data_dir, plan, sql):
    timestamped_sql = f"SELECT *, TIMESTAMP '{day(9)}' AS update_dtm FROM ({sql})"
    assert_matches_sql(plan(spark, data_dir, as_of=day(9)), timestamped_sql, data_dir)


def test_exported_documents_round_trip_to_source_rows(spark, data_dir):
    documents_df = loads.export_game_documents(spark, data_dir)
    sql = loads_sql.EXPORT_GAME_DOCUMENTS_WITHOUT_TEXT
    assert_matches_sql(documents_df.drop("play_by_play_json"), sql, data_dir)
    excluded_columns = ("update_dtm", "period_num", "ot_periods", "period_type")
    for table, shred in (("play_by_play", play_rows), ("game_roster", roster_rows)):
        stored_df = Warehouse(spark, data_dir).read(table).filter("game_id IS NOT NULL")
        assert collect_sorted_rows(
            shred(documents_df).drop(*excluded_columns)
        ) == collect_sorted_rows(stored_df.drop(*excluded_columns))


def test_flattened_elements_match_raw_elements(spark, data_dir):
    elements_df = quality.flatten_indexed(spark, data_dir)
    sql = quality_sql.FLATTEN_INDEXED_WITHOUT_TEXT
    assert_matches_sql(elements_df.drop("element_json"), sql, data_dir)
    pages = _read_raw_pages(data_dir, "game_feed")
    for row in elements_df.collect():
        assert json.loads(row.element_json) == pages[row.response_id][row.element_index]


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (raw_views.game_pages, "game_feed"),
        (raw_views.team_pages, "team_feed"),
        (raw_views.season_pages, "season_feed"),
    ],
)
def test_pages_match_raw_data_arrays(spark, data_dir, plan, table):
    pages = plan(spark, data_dir).collect()
    expected = _read_raw_pages(data_dir, table)
    assert {
        page.response_id: json.loads(page.elements_json) for page in pages
    } == expected
    assert all(page.element_count == len(expected[page.response_id]) for page in pages)


def _read_raw_pages(data_dir: str, table: str) -> dict[int, list]:
    valid_responses = connect_duckdb(data_dir).sql(
        f"SELECT response_id, body FROM {table} WHERE json_valid(body)"
    )
    bodies = {
        response_id: json.loads(body)
        for response_id, body in valid_responses.fetchall()
    }
    return {
        response_id: body["data"]
        for response_id, body in bodies.items()
        if isinstance(body, dict) and isinstance(body.get("data"), list)
    }
