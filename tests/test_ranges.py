"""Tests for reading and overwriting tables partitioned by ID range."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import isnotnull

from rinkhouse.sources import ranges
from rinkhouse.sources.ranges import RangePartitionedTable
from rinkhouse.sources.tables import create_local_df
from tests.support import in_order, get_physical_plan, collect_sorted_rows, settings

SCHEMA = {"id": "bigint", "version": "int"}
IDS = [None, -(2**63), -1, 0, 255, 256, 10**13, 2**63 - 1]


@pytest.fixture
def table(spark, tmp_path):
    return RangePartitionedTable(spark, str(tmp_path / "numbers"), SCHEMA, None, "id")


def create_versioned_df(table, ids, version):
    return create_local_df(table.spark, [(n, version) for n in ids], SCHEMA).coalesce(1)


def upsert_or_delete(table, ids, version):
    """Upsert the IDs with the given version, or delete them if the version is None."""
    updates_df = create_versioned_df(table, ids, version)

    def apply_updates(existing_df):
        unchanged_df = existing_df.join(
            updates_df, existing_df["id"].eqNullSafe(updates_df["id"]), "left_anti"
        )
        return unchanged_df.union(updates_df.filter(isnotnull("version")))

    table.patch(updates_df, apply_updates)


@pytest.mark.parametrize("max_ranges", [3, 10_000])
def test_mixed_writes_match_in_memory_model(spark, table, monkeypatch, max_ranges):
    monkeypatch.setattr(ranges, "MAX_RANGES", max_ranges)
    rng, expected = random.Random(4), [(n, 0) for n in IDS]
    table.replace(create_versioned_df(table, IDS, 0))
    for step, action in enumerate(
        "append patch copy remove append patch compact patch".split(), 1
    ):
        ids = rng.sample(IDS, 2)
        if action == "copy":
            table = RangePartitionedTable(
                spark, f"{table.path}_copy", SCHEMA, table, "id"
            )
        elif action == "compact":
            table.compact()
        elif action == "append":
            table.append(create_versioned_df(table, ids, step))
        else:
            upsert_or_delete(table, ids, step if action == "patch" else None)
            expected = [row for row in expected if row[0] not in ids]
        expected += [(n, step) for n in ids if action in ("append", "patch")]
        assert collect_sorted_rows(table.read()) == in_order(expected), action


def test_read_around_prunes_unrelated_ranges(spark, table):
    table.replace(create_versioned_df(table, [0, 5_000, 10**13], 0))
    upsert_or_delete(table, [0, 10**13], 1)
    patched_df = table.read_around(create_versioned_df(table, [3], None))
    assert collect_sorted_rows(patched_df) == [(0, 1)]
    assert [Path(file).parent.name for file in patched_df.inputFiles()] == [
        "id_range=0"
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            table.read_around(create_versioned_df(table, [3, 5_000], None))
        )
    assert "LessThanOrEqual(id,255)" in plan and "GreaterThanOrEqual(id,4864)" in plan
