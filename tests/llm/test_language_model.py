"""Tests for the maximum-entropy language model: token counts, normalization and held-out scores."""

import math
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from rinkhouse.llm import queries
from rinkhouse.llm.language_model import Training, train_language_model
from rinkhouse.llm.maxent import (
    NUM_DEDICATED_SLOTS,
    NUM_SHARED_SLOTS,
    UNKNOWN_RANK,
    BRANCHING_FACTOR,
    Model,
    WordOccurrences,
    SlotTable,
    TokenBatch,
    WordTrees,
    _add_to_rows,
    hash_contexts,
    tokenize,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    create_corpus_df,
    generate_text,
    table_rows,
    with_conflicting_columns,
)

PATTERNED_TEXTS = [
    f"red fox {generate_text(n, 1)} jumps blue owl {generate_text(-n, 1)} sleeps"
    for n in range(300)
]
TRAINING_TEXTS = [*PATTERNED_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 5_000)]


def tokens_of(text):
    return [*split_ascii_words(text), None]


def expected_unigram_stats(text, counts):
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    token_counts = [counts[token] for token in tokens_of(text)]
    score = sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts)
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        pytest.approx(score, rel=1e-9, abs=1e-9),
    )


@pytest.fixture(scope="module")
def model(spark):
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, TRAINING_TEXTS), "id", "token"
    )
    return train_language_model(
        documents_df, Training(hash_bits=14, tokens_per_task=2_000)
    )


@pytest.mark.parametrize(
    "max_broadcast_tokens", [40, 1 << 22], ids=["joined", "broadcast"]
)
def test_counts_are_exact_for_edge_case_rows(spark, model, max_broadcast_tokens):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens_of(text))
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "RED never seen", generate_text(1, 30_000)])
    ) | {None: "red owl"}
    rows = [(doc_id, text, None) for doc_id, text in texts.items()] * 2
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "score", "row", "rare"
    )
    scored_rows = model.score(
        documents_df, max_broadcast_tokens=max_broadcast_tokens
    ).collect()
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert len(scored_rows) == len(rows)
    for doc_id, *unigram_stats, score in scored_rows:
        assert tuple(unigram_stats) == expected_unigram_stats(texts[doc_id], counts)
        assert -math.inf < score < 0


def test_next_token_probabilities_sum_to_one(model):
    known_tokens = [tuple(row) for row in model.vocabulary.collect()]
    unknown_tokens = [(-1, suffix, 0) for suffix in range(NUM_SHARED_SLOTS)]
    ids, suffixes, counts = map(np.array, zip(*known_tokens, *unknown_tokens))
    context = tokenize([b"blue owl next"])
    all_ids, all_suffixes = (np.tile(column[:3], len(ids)) for column in context[:2])
    all_ids[2::3], all_suffixes[2::3] = ids, suffixes
    maxent = Model(SlotTable(model.own_tokens, model.slot_masses), model.weights)
    log10_per_count = maxent.log10_per_count(
        TokenBatch(all_ids, all_suffixes, np.full(len(ids), 3))
    )
    assert (10 ** log10_per_count[2::3] * (counts + 0.5)).sum() == pytest.approx(
        1, abs=1e-4
    )

    rank_by_token = dict(model.ranked.select("token", "rank").collect())
    ranks = np.array([rank_by_token.get(token, UNKNOWN_RANK) for token in ids])
    in_shared_slot = ~np.isin(ids, model.own_tokens)
    contexts = np.tile(hash_contexts(context)[2], (in_shared_slot.sum(), 1))
    words = WordOccurrences(contexts, suffixes[in_shared_slot], ranks[in_shared_slot])
    gains = maxent.log10_word_gains(model.trees, words)
    log10_per_count[2::3][in_shared_slot] += gains
    assert np.abs(gains).max() > 0.01
    assert (10 ** log10_per_count[2::3] * (counts + 0.5)).sum() == pytest.approx(
        1, abs=1e-4
    )


@pytest.mark.parametrize(
    "max_broadcast_tokens", [1, 1 << 22], ids=["joined", "broadcast"]
)
def test_learns_bigrams_of_rare_words_with_same_suffix(spark, max_broadcast_tokens):
    frequent_words = " ".join(f"w{n}" for n in range(NUM_DEDICATED_SLOTS))
    seen = ["boxing ring", "bowling string"]
    swapped = ["boxing string", "bowling ring"]
    documents_df = create_corpus_df(spark, [frequent_words] * 60 + seen * 50)
    trained_model = train_language_model(
        documents_df, max_broadcast_tokens=max_broadcast_tokens
    )
    scores = [
        row.score
        for row in sorted(
            trained_model.score(create_corpus_df(spark, seen + swapped)).collect()
        )
    ]
    assert min(scores[:2]) > max(scores[2:]) + 1


def test_join_and_broadcast_scores_match(spark, model):
    documents_df = create_corpus_df(
        spark, [*PATTERNED_TEXTS[:5], generate_text(0, 500), "red never seen"]
    )
    join_scores, broadcast_scores = (
        [
            row.score
            for row in sorted(
                model.score(documents_df, max_broadcast_tokens=n).collect()
            )
        ]
        for n in (1, 1 << 22)
    )
    assert join_scores == pytest.approx(broadcast_scores)


def test_learns_word_order_and_skip_gram_context(spark, model):
    texts = [
        "red fox novel jumps blue owl other sleeps",
        "fox red novel jumps blue owl other sleeps",
        "red owl novel jumps blue fox other sleeps",
    ]
    correct, swapped, mismatched = sorted(
        model.score(create_corpus_df(spark, texts)).collect()
    )
    assert (
        correct.base_score == pytest.approx(swapped.base_score) == mismatched.base_score
    )
    assert correct.score > max(swapped.score, mismatched.score, correct.base_score) + 1


def build_single_slot_model(n_words):
    """Return an untrained model and trees whose first slot holds `n_words` words, each seen once."""
    trees = WordTrees(np.array([0]), np.array([1]), np.array([n_words]))
    slot_table = SlotTable(
        np.arange(NUM_DEDICATED_SLOTS),
        np.append(trees.masses, np.ones(NUM_DEDICATED_SLOTS)),
    )
    return Model(slot_table, np.zeros((1 << 18, BRANCHING_FACTOR), np.float32)), trees


def test_scatter_adds_only_repeated_rows_and_loses_no_updates():
    maxent, trees = build_single_slot_model(2)
    contexts = np.arange(40, dtype=np.uint32).reshape(10, 4)[[0, 0, *range(10)]]
    words = WordOccurrences(contexts, np.zeros(12, int), np.zeros(12, int))
    update_counts = np.zeros(len(maxent.weights), int)
    assert maxent.log10_word_gains(trees, words) == pytest.approx(0, abs=1e-6)
    with patch("rinkhouse.llm.maxent._add_to_rows", wraps=_add_to_rows) as scatter_spy:
        maxent.learn_words(trees, words, update_counts, 0.5)

    nonzero_counts = update_counts[update_counts > 0]
    assert Counter(nonzero_counts) == {1: 36, 3: 4}
    expected = np.outer(
        nonzero_counts * 0.5 / np.sqrt(16 + nonzero_counts), [4 / 7, -3 / 7, -1 / 7]
    )
    assert maxent.weights[update_counts > 0, :3] == pytest.approx(expected, rel=1e-5)
    assert maxent.log10_word_gains(trees, words).min() > 0.05
    assert sum(len(call.args[1]) for call in scatter_spy.call_args_list) == 8


def test_large_tree_reuses_one_small_prior_table():
    _, trees = build_single_slot_model(10**8)
    ranks = np.arange(0, 10**8, 5_000)
    words = WordOccurrences(
        np.zeros((len(ranks), 4), np.uint32), np.zeros_like(ranks), ranks
    )
    prior_tables = [level.priors for _ in range(2) for _, level in trees.levels(words)]
    assert all(
        table is prior_tables[0] and len(table) < 2_000 for table in prior_tables
    )

    probabilities = np.ones(len(ranks))
    for indices, level in trees.levels(words):
        probabilities[indices] *= level.priors[level.shapes, level.truths]
    assert probabilities * 10**8 == pytest.approx(1, rel=1e-5)


def test_training_and_scoring_handle_empty_corpus(spark):
    untrained_model = train_language_model(create_corpus_df(spark, []))
    assert untrained_model.score(create_corpus_df(spark, [])).isEmpty()
    ((_, n_tokens, n_known, base_score, score),) = untrained_model.score(
        create_corpus_df(spark, ["a b"])
    ).collect()
    assert (n_tokens, n_known, base_score) == (3, 0, 0) and -math.inf < score < 0


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, league):
    texts = {row["doc_id"]: row["text"] for row in table_rows(league, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens_of(texts[doc_id])
    )
    scored_rows = queries.language_model_scores(spark, league).collect()
    n_train_tokens = counts.total()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            n_train_tokens,
        )
        unigram_stats = (row.n_tokens, row.n_known, row.base_score)
        assert unigram_stats == expected_unigram_stats(texts[row.doc_id], counts)
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.95
    )
