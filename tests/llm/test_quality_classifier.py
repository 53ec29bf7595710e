"""Tests for the line-level quality classifier: CRF correctness and held-out accuracy."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from rinkhouse.llm import queries
from rinkhouse.llm.crf import LinearChainCRF, negative_log_likelihood
from rinkhouse.llm.line_features import extract_line_features
from rinkhouse.llm.quality_classifier import train_quality_classifier
from rinkhouse.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SIZES = np.array([3, 0, 1, 5, 2])


def good(seed, lines=3):
    return "\n".join(
        f"{generate_text(seed * 100 + n, 12).capitalize()}." for n in range(lines)
    )


def junk(seed, lines=3):
    """Generate synthetic spam text."""
    return good(seed, lines).upper().replace(" ", "$$$ ")


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, {"doc_id": "bigint", "quality": "int"})


@pytest.fixture(scope="module")
def classifier(spark):
    documents_df = create_corpus_df(
        spark, [(good if n % 2 else junk)(n) for n in range(60)] + EDGE_CASE_TEXTS
    )
    labels = [(n, n % 2) for n in range(62)] + [
        (None, 1),
        (3, None),
        (5, 7),
        (0, 1),
        (999, 0),
    ]
    return train_quality_classifier(
        with_conflicting_columns(documents_df, "label"), create_labels_df(spark, labels)
    )


@pytest.fixture
def field():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(SIZES.sum(), 3))
    labels = rng.integers(2, size=SIZES.sum())
    return LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2))), features, labels


def test_marginals_and_likelihood_match_brute_force_enumeration(field):
    model, features, labels = field
    marginals = []
    loss = 0
    offsets = np.cumsum(SIZES)[:-1]
    for emissions, true_labels in zip(
        np.split(features @ model.weights, offsets), np.split(labels, offsets)
    ):
        path_weights = {
            path: np.exp(
                emissions @ path
                + sum(model.transitions[pair] for pair in pairwise(path))
            )
            for path in product((0, 1), repeat=len(emissions))
        }
        normalizer = sum(path_weights.values())
        marginals += list(
            sum(np.array(path) * weight for path, weight in path_weights.items())
            / normalizer
        )
        loss -= np.log(path_weights[tuple(true_labels)] / normalizer)
    assert model.marginals(features, SIZES) == pytest.approx(marginals)
    assert negative_log_likelihood(model, features, labels, SIZES)[0] == pytest.approx(
        loss
    )


def test_gradient_matches_finite_differences(field):
    model, features, labels = field
    params = np.append(model.weights, model.transitions)

    def evaluate_loss(theta):
        crf = LinearChainCRF(theta[:3], theta[3:].reshape(2, 2))
        return negative_log_likelihood(crf, features, labels, SIZES)

    numerical_grad = [
        (evaluate_loss(params + step)[0] - evaluate_loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert evaluate_loss(params)[1] == pytest.approx(numerical_grad, abs=1e-6)


def test_line_features_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in (good(1), *EDGE_CASE_TEXTS, "one one", "one", junk(2))
    ]
    unbatched = map(
        np.concatenate, zip(*(extract_line_features([text]) for text in texts))
    )
    assert all(map(np.array_equal, extract_line_features(texts), unbatched))


def test_score_is_length_weighted_mean_of_line_scores(spark, classifier):
    text = f"{good(70, 4)}\n\n{junk(71, 2)}"
    (row,) = classifier.score(create_corpus_df(spark, [text])).collect()
    assert [round(probability) for probability in row.line_scores] == [1, 1, 1, 1, 0, 0]
    lengths = [len(line) for line in text.split("\n") if line]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scoring_and_filtering_handle_edge_case_rows(spark, classifier):
    rows = [
        *EDGE_CASE_TEXTS,
        good(80, 5_000),
        junk(81),
        (None, good(82), None),
        (None, good(82), None),
    ]
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "score", "_score", "predicted"
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            classifier.score(documents_df), "doc_id", "score"
        )
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    filtered_df = classifier.filter(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id")[-3:] == [(6,), (None,), (None,)]


def test_untrained_classifier_returns_neutral_score(spark):
    untrained_classifier = train_quality_classifier(
        create_corpus_df(spark, []), create_labels_df(spark, [])
    )
    assert (
        untrained_classifier.score(create_corpus_df(spark, [good(1)])).first().score
        == 0.5
    )
    assert untrained_classifier.score(create_corpus_df(spark, [])).isEmpty()


def test_query_predicts_held_out_labels(spark, league):
    labels = {row["doc_id"]: row["quality"] for row in table_rows(league, "labels")}
    scored_rows = queries.quality_scores(spark, league).collect()
    assert len(scored_rows) == len(table_rows(league, "documents"))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9
