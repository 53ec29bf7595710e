"""Tests for tables, scratch storage, landing files and transports. No test opens a socket."""

import time
from email.utils import formatdate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from rinkhouse.sources.fetch import build_requests, fetch_with_retries
from rinkhouse.sources.folders import materialize, new_scratch_path
from rinkhouse.sources.landing import build_landing_path, read_landing_files
from rinkhouse.sources.tables import Table
from rinkhouse.sources.transports import HttpTransport, _parse_retry_after
from tests.fake_service import HOST, FakeService
from tests.support import day, create_table_df, collect_sorted_rows

URL_TEMPLATE = HOST + "/games/{id}?v=1"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "numbers"), {"id": "bigint"})


def ids(df):
    return sorted(row.id for row in df.collect())


def test_read_raises_until_table_is_created(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert ids(table.read(missing_ok=True)) == []
    assert table.create_if_absent().read().dtypes == [("id", "bigint")]


def test_append_replace_compact_and_truncate(spark, table):
    table.append(spark.range(2))
    assert ids(table.append(spark.range(2, 4))) == [2, 3]
    original_df = table.create_if_absent().read()
    table.replace(original_df.filter("id > 0"))
    table.append(spark.range(9, 10))
    assert (ids(original_df), ids(table.read())) == ([0, 1, 2, 3], [1, 2, 3, 9])
    table.compact()
    assert (ids(table.read()), len(table.current_paths())) == ([1, 2, 3, 9], 1)
    assert len(table.unused_paths()) == 4
    table.truncate()
    assert ids(table.read()) == []


def test_append_conforms_rows_to_table_schema(spark, table):
    table.append(spark.sql("SELECT 'extra' AS note, '12' AS id"))
    assert table.read().collect() == [(12,)]
    with pytest.raises(AnalysisException):
        table.append(spark.sql("SELECT 1 AS other"))


def test_write_without_success_marker_is_ignored(spark, table):
    table.replace(spark.range(3))
    uncommitted_dir = Path(table.path, "00000002-replace-batch_1")
    spark.range(50).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    assert ids(table.read()) == [0, 1, 2]
    table.replace(spark.range(1), "batch_1")
    assert ids(table.read()) == [0]


def test_partially_renamed_write_is_ignored(spark, table):
    table.append(spark.range(3))
    Path(table.path, "00000001-unfinished").mkdir()
    table.append(spark.range(1))
    assert ids(table.read()) == [0]


def test_labelled_write_is_idempotent(spark, table):
    table.append(spark.range(2), "batch-1")
    table.compact()
    assert ids(table.append(spark.range(7), "batch-1")) == [0, 1]
    assert ids(table.read()) == [0, 1]


def test_working_copy_does_not_modify_base_warehouse(spark, warehouse):
    create_table_df(spark, "teams", [{"team_id": 1}]).write.parquet(
        f"{warehouse.root}/teams.parquet"
    )
    base_files = sorted(Path(warehouse.root).rglob("*"))
    working_copy = warehouse.working_copy()
    working_copy.table("teams").append(
        create_table_df(spark, "teams", [{"team_id": 2}])
    )
    assert collect_sorted_rows(working_copy.read("teams"), "team_id") == [(1,), (2,)]
    working_copy.table("teams").truncate()
    assert working_copy.read("teams").isEmpty()
    assert sorted(Path(warehouse.root).rglob("*")) == base_files


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_landing_files_round_trip(spark, tmp_path):
    rows = [
        {"response_id": 1, "body": '{\n "data": ["é"]\n}', "retrieve_dtm": day(2)},
        {
            "response_id": 2,
            "body": None,
            "retrieve_dtm": day(3).replace(microsecond=250),
        },
    ]
    responses_df = create_table_df(spark, "game_feed", rows).select(
        lit("games").alias("feed"), "*"
    )
    files = responses_df.select(build_landing_path(), "body").collect()
    for name, body in [*files, ("games/3.json.part", "{")]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(body or "", encoding="utf-8")
    assert collect_sorted_rows(
        read_landing_files(spark, str(tmp_path)).drop("path")
    ) == collect_sorted_rows(responses_df)


def test_fetch_retries_failures_and_does_not_refetch_on_reuse(spark, tmp_path):
    service = FakeService(
        tmp_path / "log",
        {
            "/games/0?v=1": [(200, "Zoë")],
            "/games/1?v=1": [None, (200, "second try")],
            "/games/2?v=1": [(503, "busy")],
            "/games/3?v=1": [(307, "/moved")],
            "/moved": [(200, "found")],
            "/games/4?v=1": [None],
        },
    )
    transport = HttpTransport(requests_per_second=None, connect=service.connect)
    responses_df = fetch_with_retries(spark.range(5), "id", URL_TEMPLATE, transport)
    for _ in range(2):
        assert collect_sorted_rows(
            responses_df, "id", "attempt", "http_status", "body"
        ) == [
            (0, 1, 200, "Zoë"),
            (1, 2, 200, "second try"),
            (2, 3, 503, "busy"),
            (3, 1, 200, "found"),
            (4, 3, None, None),
        ]
    assert len(service.requests()) == 1 + 2 + 3 + 2 + 3


def test_rate_limit_is_shared_across_persistent_connections(spark, tmp_path):
    service = FakeService(tmp_path / "log", {})
    transport = HttpTransport(
        requests_per_second=20, connections=4, connect=service.connect
    )
    assert (
        len(
            transport.send(
                build_requests(spark.range(40), "id", URL_TEMPLATE, 1)
            ).collect()
        )
        == 40
    )
    timestamps, _, sequence_numbers = zip(*service.requests())
    assert timestamps[-1] - timestamps[0] >= (40 - 4) / 20 * 0.99
    assert sequence_numbers.count(1) <= 4


def test_throttled_request_honors_retry_after(spark, tmp_path):
    service = FakeService(
        tmp_path / "log", {"/games/0?v=1": [(429, "3"), (200, "at last")]}
    )
    transport = HttpTransport(requests_per_second=None, connect=service.connect)
    assert (
        fetch_with_retries(spark.range(1), "id", URL_TEMPLATE, transport).first().body
        == "at last"
    )
    throttled_at, retried_at = (timestamp for timestamp, _, _ in service.requests())
    assert retried_at - throttled_at >= 3


def test_parse_retry_after_does_not_cap_long_delays():
    in_an_hour = formatdate(time.time() + 3600, usegmt=True)
    delays = [
        _parse_retry_after({"Retry-After": value})
        for value in ("3600", in_an_hour, "soon")
    ]
    assert delays == pytest.approx([3600, 3600, 0], abs=5)


def test_url_template_requires_key_placeholder(spark):
    with pytest.raises(ValueError, match="{id}"):
        build_requests(spark.range(1), "id", f"{HOST}/games", 1)
