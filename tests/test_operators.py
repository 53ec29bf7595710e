"""Test the generic operators against plain Python reference implementations."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, transform

from rinkhouse.functions.rates import percent
from rinkhouse.functions.times import elapsed_seconds
from rinkhouse.operators import rows as row_operators
from rinkhouse.operators import sequences
from rinkhouse.operators.graphs import compute_shortest_distances, page_rank
from rinkhouse.operators.logistic import fit_logistic
from rinkhouse.operators.membership import with_not_in
from rinkhouse.operators.paired_comparisons import fit_bradley_terry
from rinkhouse.operators.upsert import (
    check_key_conflicts,
    rejected,
    deduplicate_consistent_keys,
    upsert,
    upsert_sequentially,
)
from rinkhouse.sources.tables import create_local_df
from tests.support import in_order, collect_sorted_rows, settings


def numbers(spark, column_names, rows):
    return create_local_df(spark, rows, dict.fromkeys(column_names.split(), "bigint"))


@pytest.fixture(params=[1, 7, 10**9], ids=["many cuts", "some cuts", "no cuts"])
def sequence_rows(request, monkeypatch):
    """Return (key, position, value) rows with a hot key, a null key, ties, nulls and duplicates."""
    monkeypatch.setattr(sequences, "MIN_ROWS_PER_CUT", request.param)
    rng = random.Random(3)
    keys = [1] * 10 + [None, *range(2, 12)]
    positions = [None, *range(-5, 60)]
    values = [None, None, None, 1, 1, 2]
    return [tuple(map(rng.choice, (keys, positions, values))) for _ in range(900)]


def group_by_key(rows):
    return (list(group) for _, group in groupby(in_order(rows), key=lambda row: row[0]))


def test_with_previous(spark, sequence_rows):
    expected = [
        (*row, group[n - 1][2] if n else -1)
        for group in group_by_key(sequence_rows)
        for n, row in enumerate(group)
    ]
    df = numbers(spark, "key place value", sequence_rows)
    result = sequences.with_previous(df, ["key"], ["place"], ["value"], default=-1)
    assert collect_sorted_rows(result) == in_order(expected)


def test_with_forward_fill(spark, sequence_rows):
    expected = []
    for group in group_by_key(sequence_rows):
        last_non_null = None
        for row in group:
            last_non_null = row[2] or last_non_null
            expected.append((*row, last_non_null))
    df = numbers(spark, "key place value", sequence_rows)
    assert collect_sorted_rows(
        sequences.with_forward_fill(df, ["key"], ["place"], "value")
    ) == in_order(expected)


def test_with_run_number(spark, sequence_rows):
    expected = [
        (*row, run_number)
        for group in group_by_key(sequence_rows)
        for run_number, (_, run) in enumerate(groupby(group, key=lambda row: row[2]), 1)
        for row in run
    ]
    df = numbers(spark, "key place value", sequence_rows)
    result = sequences.with_run_number(df, ["key"], ["place"], "value")
    assert collect_sorted_rows(result) == in_order(expected)


def test_with_preceding_aggregates(spark, sequence_rows):
    distinct_rows, expected = set(sequence_rows), []
    for group in group_by_key(distinct_rows):
        for n, row in enumerate(group):
            positions = [
                position for _, position, _ in group[:n] if position is not None
            ]
            total = sum(value or 0 for *_, value in group[:n])
            expected.append((*row, total, min(positions, default=None)))
    df = numbers(spark, "key place value", list(distinct_rows))
    result = sequences.with_preceding_aggregates(
        df, ["key"], ["place", "value"], ["value"], [], ["place"]
    )
    assert collect_sorted_rows(result) == expected


def test_row_numbers_are_consecutive_across_partitions(spark):
    ids = random.Random(1).sample(range(-(2**61), 2**61), 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = row_operators.numbered(
            numbers(spark, "id", [[n] for n in ids]), "id", "place"
        )
    assert collect_sorted_rows(result, "place", "id") == list(enumerate(sorted(ids)))


def test_repeats_rows_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(row_operators, "COPIES_PER_BLOCK", 4)
    counts = [-1, 0, 1, 4, 5, 23]
    result = row_operators.repeated(
        numbers(spark, "n", [[n] for n in counts]), col("n")
    )
    assert collect_sorted_rows(result) == [(n,) for n in counts for _ in range(n)]


def test_deduplicates_consistent_keys_and_rejects_conflicting_or_null_keys(spark):
    rows = [(1, None), (1, None), (2, 5), (2, 5), (2, None), (None, 7), (3, 8)]
    df = numbers(spark, "id value", rows)
    assert collect_sorted_rows(deduplicate_consistent_keys(df, ["id"])) == [
        (1, None),
        (3, 8),
    ]
    conflicts = [(2, 5, "conflict"), (2, 5, "conflict"), (2, None, "conflict")]
    rejected_df = rejected(df, check_key_conflicts(df, ["id"]), "id")
    assert collect_sorted_rows(rejected_df) == [*conflicts, (None, 7, "no_key")]


def test_conflict_detection_uses_null_safe_equality(spark):
    duplicates = [(1, None, None), (1, None, None), (2, 5, None), (2, 5, None)]
    conflicts = [
        (3, 5, None),
        (3, None, 5),
        (4, 5, 6),
        (4, 5, None),
        (5, 1, 2),
        (5, 2, 1),
    ]
    df = numbers(spark, "key one other", duplicates + conflicts)
    assert collect_sorted_rows(deduplicate_consistent_keys(df, ["key"])) == [
        (1, None, None),
        (2, 5, None),
    ]
    assert deduplicate_consistent_keys(df.select("key"), ["key"]).count() == 5


def test_upsert_sequentially_matches_upserting_each_batch(spark):
    def is_unchanged(old, new):
        return old["state"] == new["state"]

    rng = random.Random(5)
    column_names = "id state created turn"
    batches = [
        [
            (key, rng.choice([None, 1, 2]), batch_id, batch_id)
            for key in rng.sample(range(40), 20)
        ]
        for batch_id in range(5)
    ]
    expected, write_counts = batches[0], dict.fromkeys(range(40), 0)
    for batch in batches[1:]:
        inputs = numbers(spark, column_names, expected), numbers(
            spark, column_names, batch
        )
        merged = collect_sorted_rows(upsert(*inputs, "id", is_unchanged, ["created"]))
        expected = [row[:-1] for row in merged]
        for key, *_, action in merged:
            write_counts[key] += action != "kept"
    inputs = numbers(spark, column_names, batches[0]), numbers(
        spark, column_names, sum(batches[:0:-1], [])
    )
    result = upsert_sequentially(*inputs, "id", "turn", is_unchanged, ["created"]).drop(
        "turns"
    )
    assert collect_sorted_rows(result) == [
        (*row, write_counts[row[0]]) for row in expected
    ]


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        ([1], [False, True, None]),
        ([1, None], [False, None, None]),
        ([None], [None, None, None]),
        ([], [True, True, True]),
    ],
)
def test_not_in_uses_three_valued_logic(spark, entries, expected):
    df, lookup_df = (
        numbers(spark, "id", [[n] for n in ids]) for ids in ([1, 2, None], entries)
    )
    assert [
        absent
        for _, absent in collect_sorted_rows(with_not_in(df, "id", lookup_df, "absent"))
    ] == expected


def test_percent_rounds_half_up(spark):
    df = numbers(spark, "part whole", [(0, 0), (1, 128), (2, 3), (10**15, 3 * 10**15)])
    result = df.withColumn("percent", percent(col("part"), col("whole")))
    assert [row[2] for row in collect_sorted_rows(result)] == [
        None,
        0.7813,
        66.6667,
        33.3333,
    ]


def test_elapsed_seconds_is_null_for_malformed_clock(spark):
    cases = {
        "01:06": 1266,
        "20:00": 2400,
        "7:5": None,
        "01:60": None,
        "01:06\n": None,
        "": None,
    }
    cases |= {"--:--": None, "٠١:٠٦": None}
    seconds = transform(lit(list(cases)), lambda clock: elapsed_seconds(lit(2), clock))
    assert spark.range(1).select(seconds).first()[0] == list(cases.values())


def test_page_rank_converges_to_fixed_point(spark):
    randrange = random.Random(2).randrange
    weights = {(randrange(25), randrange(30)): randrange(1, 10) for _ in range(70)}
    # Add a closed cycle and a long chain, both of which converge slowly.
    weights |= {(0, 40): 1, (40, 41): 1, (41, 40): 1} | {
        (n, n + 1): 1 for n in range(50, 70)
    }
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((source, target), 0.0) for source in nodes] for target in nodes]
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))

    edges_df = numbers(
        spark, "source target weight", [(*e, w) for e, w in weights.items()]
    )
    ranks = dict(page_rank(edges_df).collect())
    assert ranks == pytest.approx(dict(zip(nodes, expected)), rel=1e-3)
    assert sum(ranks.values()) == pytest.approx(1)


def test_shortest_distances_handle_long_chains_and_shortcuts(spark):
    chain = [(node, group) for group in range(12) for node in (group, group + 1)]
    members_df = numbers(
        spark, "node team", [*chain, (0, 20), (3, 20), (98, 30), (99, 30)]
    )
    expected = {0: 0, 1: 1, 2: 2} | {node: node - 2 for node in range(3, 13)}
    assert (
        dict(compute_shortest_distances(members_df, "node", ["team"], lit(0)).collect())
        == expected
    )


def test_bradley_terry_strengths_satisfy_likelihood_equations(spark):
    # League 1 is imbalanced and has two connected components; league 3 has an unbeaten team among 38.
    records = [(1, 1, 2, 10**6, 10**6), (1, 2, 3, 5, 2.5), (1, 8, 9, 1, 0)]
    records += [(2, a, b, 6, (a * b) % 5 + 1) for a in range(4) for b in range(a)]
    records += [
        (3, a, b, 10, 10 if a == 37 else (a + b) % 9)
        for a in range(38)
        for b in range(a)
    ]
    records += [
        (league, b, a, games, games - wins) for league, a, b, games, wins in records
    ]
    schema = dict.fromkeys(["league", "side", "opponent", "games"], "bigint") | {
        "wins": "double"
    }
    result = fit_bradley_terry(create_local_df(spark, records, schema)).collect()

    strengths = {(row.league, row.side): row.strength for row in result}
    assert len(strengths) == len(result) == 47
    for league, side, games, wins, strength in result:
        matchups = [record for record in records if record[:2] == (league, side)]
        assert (games, wins) == (
            sum(r[3] for r in matchups),
            sum(r[4] for r in matchups),
        )
        expected_wins = sum(
            r[3] * strength / (strength + strengths[league, r[2]]) for r in matchups
        )
        assert wins + 1 == pytest.approx(
            2 * strength / (strength + 1) + expected_wins, abs=1e-5
        )


def test_logistic_regression_recovers_known_probabilities(spark):
    expected = {x: 1 / (1 + np.exp(0.5 - 0.8 * x)) for x in range(-3, 4)}
    rows = [(x, 1, round(10**6 * p)) for x, p in expected.items()]
    rows += [(x, 0, 10**6 - weight) for x, _, weight in rows]
    training_df = numbers(spark, "x outcome weight", rows)
    probability = fit_logistic(training_df, [col("x"), lit(0)], "outcome")
    assert dict(training_df.select("x", probability).collect()) == pytest.approx(
        expected, abs=1e-3
    )


def test_logistic_regression_does_not_saturate_on_single_class(spark):
    training_df = numbers(spark, "x outcome weight", [(1, 1, 2), (2, 1, 1)])
    probability = fit_logistic(training_df, [col("x")], "outcome")
    assert all(0.5 < p < 0.99 for (p,) in training_df.select(probability).collect())
