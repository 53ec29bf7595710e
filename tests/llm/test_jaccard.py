"""Tests for the n-gram Jaccard similarity join against a brute-force pairwise comparison."""

import random

import pytest

from rinkhouse.llm import jaccard, queries, queries_sql
from rinkhouse.llm.components import connected_components
from rinkhouse.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    NO_BROADCAST_CONFIG,
    EDGE_CASE_TEXTS,
    split_ascii_words,
    assert_matches_corpus_sql,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows, settings


def brute_force_jaccard(rows):
    def extract_ngrams(text):
        words = split_ascii_words(text)
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    ngram_sets = [extract_ngrams(text) for _, text, _ in rows]
    neighbors = [
        {
            j
            for j, b in enumerate(ngram_sets)
            if j != i and a and 5 * len(a & b) >= 4 * len(a | b)
        }
        for i, a in enumerate(ngram_sets)
    ]
    result = []
    for i, (doc_id, _, _) in enumerate(rows):
        members = {i}
        while (expanded := members.union(*(neighbors[j] for j in members))) != members:
            members = expanded
        min_doc_id = min(
            (rows[j][0] for j in members if rows[j][0] is not None), default=None
        )
        result.append((doc_id, min_doc_id, len(members), len(neighbors[i])))
    return in_order(result)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled_rows():
    chain_words = generate_text(1, 400).split()
    boundary_words = generate_text(2, 54).split()
    texts = [
        apply_random_edits(generate_text(0, 120), seed, seed % 3) for seed in range(45)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 8)]
    texts += [" ".join(boundary_words[:size]) for size in (54, 44)] + [
        " ".join(boundary_words[11:])
    ]
    texts += [
        f"{generate_text(3, 70)} {generate_text(seed, 12)}" for seed in range(10, 25)
    ]
    texts += [
        generate_text(4, 30_000),
        generate_text(4, 29_000),
        "Two  WORDS",
        "two words",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [(n, text, "web") for n, text in enumerate(texts)]
    rows += [
        rows[0],
        rows[0],
        (None, texts[0], None),
        (None, generate_text(5), None),
        (7, generate_text(6), None),
    ]
    return rows


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_banding_meets_target_recall_with_fewest_bands(threshold):
    config = JaccardJoinConfig(threshold=threshold)
    n_bands, rows_per_band = config.banding()
    band_miss_prob = 1 - threshold**rows_per_band
    assert n_bands * rows_per_band <= config.max_hashes
    assert (
        band_miss_prob**n_bands <= 1 - config.recall < band_miss_prob ** (n_bands - 1)
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoinConfig(threshold=0.1, max_hashes=8)


def test_links_and_clusters_match_brute_force_across_blocks(spark, tangled_rows):
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, tangled_rows), "class_id", "_class", "node"
    )
    with settings(spark, NO_BROADCAST_CONFIG):
        result_df = cluster_near_duplicates(
            documents_df, JaccardJoinConfig(block_texts=8, block_grams=20_000)
        )
        actual = collect_sorted_rows(
            result_df, "doc_id", "class_id", "class_size", "n_links"
        )
    assert actual == brute_force_jaccard(tangled_rows)
    assert set(result_df.columns) == {*documents_df.columns, "class_size", "n_links"}


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 100)
    rows = [
        (3, text, "a"),
        (2, apply_random_edits(text, 1, 1), "b"),
        (2, apply_random_edits(text, 1, 1), "b"),
    ]
    rows += [
        (None, text, "c"),
        (None, generate_text(1), "d"),
        (None, generate_text(1), "d"),
        (5, None, "e"),
    ]
    documents_df = with_conflicting_columns(create_corpus_df(spark, rows), "component")
    with settings(spark, NO_BROADCAST_CONFIG):
        deduplicated_df = drop_near_duplicates(documents_df)
        actual = in_order((row.doc_id, row.source) for row in deduplicated_df.collect())
    assert deduplicated_df.columns == documents_df.columns
    assert actual == [(2, "b"), (5, "e"), (None, "d")]


def test_hash_collisions_do_not_drop_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_MARKS", 1)
    texts = [
        generate_text(0, 100),
        apply_random_edits(generate_text(0, 100), 1, 1),
        generate_text(1),
        generate_text(2),
        generate_text(2),
        None,
    ]
    deduplicated_df = drop_near_duplicates(create_corpus_df(spark, texts))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (2,), (3,), (5,)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(60, numPartitions=1)
        .filter("id != 40")
        .selectExpr("id node", "id + 1 other")
    )
    components = dict(connected_components(edges_df).collect())
    assert len(components) == 61 and len(set(components.values())) == 2
    assert all(
        (node <= 40) == (component <= 40) for node, component in components.items()
    )


def test_query_matches_reference_sql(spark, league):
    result_df = queries.near_duplicate_classes(spark, league)
    assert_matches_corpus_sql(result_df, queries_sql.NEAR_DUPLICATE_CLASSES, league)
