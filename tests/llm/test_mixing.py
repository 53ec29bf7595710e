"""Tests for temperature-based source mixing: exponent selection and per-source token budgets."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rinkhouse.llm import queries
from rinkhouse.llm.mixing import MixTarget, mix_sources, compute_source_weights
from rinkhouse.sources.tables import create_local_df
from tests.llm.support import (
    NO_BROADCAST_CONFIG,
    EDGE_CASE_TEXTS,
    split_ascii_words,
    create_corpus_df,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, settings

TOKEN_COUNTS = np.array([9000, 900, 90, 10])


def compute_weights(spark, **target_kwargs):
    sizes_df = create_local_df(
        spark,
        [(int(n_tokens),) for n_tokens in (*TOKEN_COUNTS, 0)],
        {"tokens": "bigint"},
    )
    rows = sorted(
        compute_source_weights(sizes_df, MixTarget(size=1, **target_kwargs)).collect(),
        reverse=True,
    )
    weights = np.array([row.weight for row in rows])
    unnormalized = TOKEN_COUNTS ** rows[0].exponent
    assert weights == pytest.approx(unnormalized / unnormalized.sum())
    return weights


@pytest.mark.parametrize("entropy", [0.6, 1.0])
def test_exponent_meets_target_entropy(spark, entropy):
    weights = compute_weights(spark, entropy=entropy, max_epochs=None)
    assert -weights @ np.log(weights) / np.log(4) == pytest.approx(entropy, abs=1e-5)


@pytest.mark.parametrize("entropy", [0.99, None])
def test_max_epochs_bounds_exponent(spark, entropy):
    epochs = (
        compute_weights(spark, entropy=entropy, max_epochs=3)
        * TOKEN_COUNTS.sum()
        / TOKEN_COUNTS
    )
    assert 3 - 1e-3 < epochs.max() <= 3


def test_mix_above_target_entropy_is_unchanged(spark):
    assert compute_weights(spark, entropy=0.1) == pytest.approx(
        TOKEN_COUNTS / TOKEN_COUNTS.sum()
    )


def test_rejects_infeasible_target():
    with pytest.raises(ValueError, match="repetition limit"):
        MixTarget(size=5, max_epochs=4)


def test_budgets_are_met_within_half_a_document_regardless_of_partitioning(spark):
    source_expr = "CASE WHEN id < 400 THEN NULL WHEN id < 2000 THEN 'small' ELSE 'hot' END AS source"
    documents_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'' AS text", source_expr
    )
    target = MixTarget(entropy=0.8, max_epochs=None, size=1)
    token_count = col("doc_id") % 10 + 1
    mixed_rows = mix_sources(documents_df, target, token_count).collect()
    for source, n_docs in ((None, 400), ("small", 1600), ("hot", 18_000)):
        source_rows = [row for row in mixed_rows if row.source == source]
        assert (
            abs(
                sum(row.n_tokens for row in source_rows)
                - source_rows[0].weight * 110_000
            )
            <= 5.5
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        *full_epochs, _ = sorted(Counter(row.epoch for row in source_rows).items())
        assert all(n_rows == n_docs for _, n_rows in full_epochs)
        assert bool(full_epochs) == (source != "hot")
    blocks = {(row.source, row.epoch, row.block) for row in mixed_rows}
    assert len({row.block_order for row in mixed_rows}) == len(blocks)
    with settings(spark, NO_BROADCAST_CONFIG):
        remixed_df = mix_sources(documents_df.repartition(3), target, token_count)
        assert set(remixed_df.collect()) == set(mixed_rows)


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *[(None, "twice over", "web")] * 2,
        (9, None, "wordless"),
    ]
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "epoch", "weight", "_quota", "tokens"
    )
    mixed_df = mix_sources(documents_df, MixTarget(size=2))
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id")
    )
    assert [copy_counts[doc_id] for doc_id in (3, 4, 5, 6, None, 9)] == [
        2,
        2,
        2,
        2,
        4,
        0,
    ]
    assert [copy_counts[doc_id] for doc_id in (0, 1, 2)] == [0, 0, 0]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))


def test_balanced_sources_keep_each_document_once(spark):
    rows = [(n, generate_text(n, 20 + n % 7), f"source {n % 3}") for n in range(90)]
    mixed_df = mix_sources(create_corpus_df(spark, rows))
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch") == [
        (n, 0) for n in range(90)
    ]


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(create_corpus_df(spark, [])).isEmpty()


def test_query_meets_token_budget(spark, league):
    total_words = sum(
        len(split_ascii_words(row["text"])) for row in table_rows(league, "documents")
    )
    mixed_tokens = (
        queries.source_mixture(spark, league).agg(F.sum("n_tokens")).first()[0]
    )
    assert mixed_tokens == pytest.approx(MixTarget().size * total_words, rel=0.03)
