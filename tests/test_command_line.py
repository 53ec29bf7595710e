"""Tests for the CLI commands, using a fake HTTP service instead of the network."""

import json
from functools import partial
from pathlib import Path

from rinkhouse import __main__ as command_line
from rinkhouse.plans import catalog
from rinkhouse.sources.transports import HttpTransport
from tests.fake_service import HOST, FakeService
from tests.support import collect_sorted_rows

GAME = {"id": 5, "gameType": 2, "gameStateId": 7, "homeScore": 1, "visitingScore": 0}
API_RESPONSES = {
    "/games": {"data": [GAME]},
    "/teams": {"data": [{"id": 1}, {"id": 2}]},
    "/seasons": {"data": [{"id": 2024}]},
    "/games/5": {"id": 5, "plays": [{"details": {"homeScore": 1, "awayScore": 0}}]},
}


def test_list_describes_every_plan(capsys):
    command_line.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(catalog())


def test_docs_describe_every_plan():
    docs = (Path(__file__).parent.parent / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in catalog() if f"| `{name}` |" not in docs] == []


def test_refresh_then_run_plan_end_to_end(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda settings: spark)
    responses = {
        path: [(200, json.dumps(payload))] for path, payload in API_RESPONSES.items()
    }
    fake_transport_factory = partial(
        HttpTransport, connect=FakeService(tmp_path / "log", responses).connect
    )
    monkeypatch.setattr(command_line, "HttpTransport", fake_transport_factory)
    url_args = [f"--{feed}-url={HOST}/{feed}" for feed in ("games", "teams", "seasons")]
    url_args.append(f"--document-url={HOST}/games/{{game_id}}")

    command_line.main(["refresh", warehouse.root, "--rate=100", "--strict", *url_args])
    command_line.main(["refresh", warehouse.root, "--incremental", url_args[-1]])
    command_line.main(
        ["run", "first_to_n_win_rate", warehouse.root, f"--out={tmp_path}/answer"]
    )

    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [
        (1, 1, 0, 100.0)
    ]
    assert collect_sorted_rows(warehouse.read("teams"), "team_id") == [(1,), (2,)]
