"""Document quality classification based on line-level predictions.

A conditional random field (CRF) labels each line good or bad from its own features, its neighbours'
features and its neighbours' labels. A document's score is the length-weighted mean of its lines'
marginal probabilities of being good, i.e. the expected fraction of good text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from rinkhouse.llm.batches import (
    list_array,
    map_texts,
    chunk_texts,
    positions_within_groups,
    struct_array,
)
from rinkhouse.llm.columns import with_struct_fields
from rinkhouse.llm.crf import LinearChainCRF, fit_crf
from rinkhouse.llm.line_features import (
    LINE_FEATURES,
    extract_line_features,
    add_neighbour_features,
)
from rinkhouse.operators.joins import unique_column_name

DEFAULT_THRESHOLD = 0.3
MAX_EXAMPLES = 5_000
LINES_PER_EXAMPLE = 64
EXAMPLES_PER_CHAIN = 2

_EXAMPLES_SCHEMA = "draw long, part long, label int, features array<float>"
_SCORES_SCHEMA = "struct<score: double, line_scores: array<float>>"


@dataclass(frozen=True)
class QualityClassifier:
    """A trained classifier that accepts documents scoring at least ``threshold``."""

    chain: LinearChainCRF
    threshold: float = DEFAULT_THRESHOLD

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` from 0 to 1, ``predicted`` (1 for accepted) and ``line_scores``.

        ``line_scores`` holds the probability that each non-blank line is good, in line order.
        Scores depend only on the text, so duplicate rows get the same score. A null text or one
        with no words scores 0.
        """
        scored = with_struct_fields(documents, self._scores(text_col))
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )

    def filter(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the accepted documents with their columns unchanged."""
        score_col = unique_column_name("score", documents)
        scored = with_struct_fields(
            documents, struct(self._scores(text_col)["score"].alias(score_col))
        )
        return scored.filter(col(score_col) >= self.threshold).drop(score_col)

    def _scores(self, text_col: str) -> Column:
        score_texts = partial(_score_texts, self.chain)
        return map_texts(col(text_col), _SCORES_SCHEMA, lambda: score_texts)


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.1,
    threshold: float = DEFAULT_THRESHOLD,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityClassifier:
    """Fit the classifier on the documents that ``labels`` marks 1 (good) or 0 (bad).

    Lines inherit their document's label. An example is up to `LINES_PER_EXAMPLE` consecutive lines.
    Training uses at most ``max_examples`` examples, sampled by hash from at most that many labelled
    ids. Examples are concatenated in pairs so that the CRF also sees good-to-bad transitions.

    Labels with a null id or a value other than 0 or 1 are ignored, and an id with both labels is
    treated as bad. With no training examples, every line gets a probability of 0.5.
    """
    id_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    sampled_labels = (
        id_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    examples = (
        documents.select(
            col(id_col).alias("id"), col(text_col).cast("binary").alias("text")
        )
        .join(broadcast(sampled_labels), "id")
        .select(xxhash64("id", "text").alias("draw"), "label", "text")
        .mapInArrow(_build_examples, _EXAMPLES_SCHEMA)
        .orderBy(xxhash64("draw", "part"))
        .limit(max_examples)
        .toArrow()
    )
    feature_lists = examples["features"].combine_chunks()
    features = (
        feature_lists.flatten()
        .to_numpy()
        .reshape(-1, len(LINE_FEATURES))
        .astype(np.float64)
    )
    line_counts = feature_lists.value_lengths().to_numpy() // len(LINE_FEATURES)
    sequence_lengths = np.bincount(
        np.arange(len(line_counts)) // EXAMPLES_PER_CHAIN, line_counts
    ).astype(np.int64)
    line_labels = np.repeat(examples["label"].to_numpy(), line_counts)
    crf = fit_crf(
        add_neighbour_features(features, sequence_lengths),
        line_labels,
        sequence_lengths,
        penalty,
    )
    return QualityClassifier(crf, threshold)


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_features = [
            extract_line_features(chunk) for chunk in chunk_texts(batch["text"])
        ]
        features, _, line_counts = map(np.concatenate, zip(*chunk_features))
        example_counts = -(-line_counts // LINES_PER_EXAMPLE)
        doc_indices = np.repeat(np.arange(len(batch)), example_counts)
        parts = positions_within_groups(example_counts)
        example_lengths = np.minimum(
            line_counts[doc_indices] - parts * LINES_PER_EXAMPLE, LINES_PER_EXAMPLE
        )
        columns = {
            "draw": batch["draw"].take(doc_indices),
            "part": parts,
            "label": batch["label"].take(doc_indices),
            "features": list_array(
                example_lengths * len(LINE_FEATURES), features.ravel()
            ),
        }
        yield pa.record_batch(columns)


def _score_texts(chain: LinearChainCRF, texts: list[bytes]) -> pa.StructArray:
    lines = extract_line_features(texts)
    line_scores = chain.marginals(
        add_neighbour_features(lines.features, lines.sizes), lines.sizes
    )
    doc_indices = np.repeat(np.arange(len(texts)), lines.sizes)
    good_bytes = np.bincount(doc_indices, line_scores * lines.lengths, len(texts))
    total_bytes = np.bincount(doc_indices, lines.lengths, len(texts))
    return struct_array(
        score=good_bytes / np.maximum(total_bytes, 1),
        line_scores=list_array(lines.sizes, line_scores.astype(np.float32)),
    )
