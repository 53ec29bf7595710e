"""A hashed maximum-entropy language model: features, softmax and gradients on NumPy batches.

The model is a hierarchical softmax. It predicts one of `BRANCHING_FACTOR` classes, then one of that
class's `BRANCHING_FACTOR` slots, and then the word within the slot, using a tree with a leaf for
every known word. Each step is a softmax over hashed n-gram and skip-gram features of the preceding
words. The most frequent words have dedicated slots, and the rest share slots by suffix hash. With
zero weights it reduces to the unigram model.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from rinkhouse.llm.batches import hash_ranges, mix64, sizes_to_offsets, split_words

BRANCHING_FACTOR = 32
NUM_SLOTS = BRANCHING_FACTOR * BRANCHING_FACTOR
NUM_SHARED_SLOTS = 768
NUM_DEDICATED_SLOTS = NUM_SLOTS - NUM_SHARED_SLOTS
SUFFIX_BYTES = 3
PSEUDO_COUNT = 0.5
UNKNOWN_RANK = -1

CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))
"""The lookback offsets of each feature: a bigram, a trigram and two skip-grams."""

MINIBATCH_SIZE = 1000

_START_OF_TEXT = 0
_END_OF_TEXT = 1
_MAX_LOGIT = 30.0
# Keeps the product of five exponentiated weights from overflowing float32.
_MAX_WEIGHT = 16.0
_PRIOR_VISITS = 16
_HASH_BATCH_SIZE = 4 * MINIBATCH_SIZE
_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHING_FACTOR))
_ONES = np.ones(BRANCHING_FACTOR, np.float32)
_ROW_OFFSETS = np.arange(MINIBATCH_SIZE) * BRANCHING_FACTOR


class TokenBatch(NamedTuple):
    """The tokens of a batch of texts in order: each text's words, then an end-of-text token."""

    ids: np.ndarray
    endings: np.ndarray
    """The shared slot that each token's suffix hashes to."""
    sizes: np.ndarray
    """The number of tokens in each text."""


def tokenize(texts: list[bytes]) -> TokenBatch:
    words = split_words(texts)
    suffix_starts = np.maximum(words.starts, words.ends - SUFFIX_BYTES)
    endings = (
        hash_ranges(words.data, suffix_starts, words.ends).astype(np.uint32)
        % NUM_SHARED_SLOTS
    )
    return TokenBatch(
        np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_OF_TEXT),
        np.insert(endings.astype(np.int32), words.bounds[1:], 0),
        words.counts + 1,
    )


class SlotTable:
    """Maps tokens to slots and stores the unigram mass of each slot.

    ``masses`` lists the shared slots first, then the slots of ``dedicated_tokens``. Slots are
    numbered by descending mass, so each class groups outcomes of similar frequency.
    """

    def __init__(self, dedicated_tokens: np.ndarray, masses: np.ndarray):
        mass_order = np.argsort(-masses, kind="stable")
        self._own = pd.Index(dedicated_tokens)
        self._numbers = np.argsort(mass_order)
        self.masses = masses[mass_order]

    def slots(self, tokens: TokenBatch) -> np.ndarray:
        dedicated_indices = self._own.get_indexer(tokens.ids)
        return self._numbers[
            np.where(
                dedicated_indices < 0,
                tokens.endings,
                NUM_SHARED_SLOTS + dedicated_indices,
            )
        ]


class WordOccurrences(NamedTuple):
    """Occurrences of words in shared slots, each with its row from `hash_contexts`."""

    contexts: np.ndarray
    endings: np.ndarray
    ranks: np.ndarray
    """Each word's zero-based rank in its slot by descending count, or `UNKNOWN_RANK`."""


class _TreeLevel(NamedTuple):
    """One hierarchical softmax step for a batch: each token's current node and target child."""

    contexts: np.ndarray
    names: np.ndarray
    """The id of each token's node, unique across the model."""
    shapes: np.ndarray
    truths: np.ndarray
    priors: np.ndarray
    """The unigram probabilities of the children of each node shape."""


class _NodeShapes(NamedTuple):
    """Lookup tables with one row per node shape and one column per child."""

    priors: np.ndarray
    offsets: np.ndarray
    """The number of words in the node that precede the child."""
    below: np.ndarray
    """The child's shape index, or -1 for a leaf."""


class WordTrees:
    """One tree per shared slot, with a leaf for each word and a final leaf for unknown words.

    A node is a range of ranks, so the trees need only a histogram rather than the vocabulary:
    ``sizes`` is the number of words for each pair of ``endings`` and ``counts``.
    """

    def __init__(self, endings: np.ndarray, counts: np.ndarray, sizes: np.ndarray):
        endings = np.append(endings, np.arange(NUM_SHARED_SLOTS))
        counts = np.append(counts, np.zeros(NUM_SHARED_SLOTS))
        sizes = np.append(sizes, np.ones(NUM_SHARED_SLOTS, np.int64))
        order = np.lexsort((-counts, endings))
        masses = sizes * (counts + PSEUDO_COUNT)
        self.masses = np.bincount(endings, masses)
        self._roots = sizes_to_offsets(np.bincount(endings, sizes).astype(np.int64))
        self._words_before = sizes_to_offsets(sizes[order]).astype(np.float64)
        self._mass_before = np.append(0, np.cumsum(masses[order]))

    def levels(self, words: WordOccurrences) -> Iterator[tuple[np.ndarray, _TreeLevel]]:
        """Traverse top-down, yielding the indices of words not yet at a leaf and their level."""
        priors, offsets, child_shapes = self._shapes
        sizes = np.diff(self._roots).take(words.endings)
        active, depth = np.flatnonzero(sizes > 1), 0
        ranks = np.where(words.ranks == UNKNOWN_RANK, sizes - 1, words.ranks).astype(
            np.int32
        )
        ranks = ranks.take(active)
        shapes = words.endings.take(active).astype(np.int64)
        starts = self._roots.take(shapes)
        while len(active):
            children = shapes * BRANCHING_FACTOR
            for bit in reversed(range(BRANCHING_FACTOR.bit_length() - 1)):
                children += (offsets.take(children + (1 << bit)) <= ranks) << bit
            contexts = words.contexts.take(active, axis=0)
            node_ids = NUM_SLOTS + starts * BRANCHING_FACTOR + depth
            yield active, _TreeLevel(
                contexts, node_ids, shapes, children - shapes * BRANCHING_FACTOR, priors
            )
            child_offsets = offsets.take(children)
            shapes = child_shapes.take(children)
            depth = depth + 1
            non_leaf = np.flatnonzero(shapes >= 0)
            active = active.take(non_leaf)
            shapes = shapes.take(non_leaf).astype(np.int64)
            ranks = (ranks - child_offsets).take(non_leaf)
            starts = (starts + child_offsets).take(non_leaf)

    @cached_property
    def _shapes(self) -> _NodeShapes:
        """All node shapes (ways of splitting a node's words among its children), roots first.

        Equal-sized nodes whose words have a uniform count share a shape, so the number of shapes
        is roughly the number of distinct counts, regardless of vocabulary size.
        """
        starts = self._roots[:-1, None]
        sizes = np.diff(self._roots)[:, None]
        shapes_by_depth = []
        split_indices = np.arange(BRANCHING_FACTOR + 1)
        n_shapes = 0
        while len(starts):
            # A root's children grow geometrically in size, which gives frequent words short paths.
            split_points = (
                sizes * split_indices // BRANCHING_FACTOR
                if shapes_by_depth
                else sizes ** (split_indices / BRANCHING_FACTOR) * (split_indices > 0)
            )
            offsets = np.minimum(
                np.maximum(split_points.astype(np.int64), split_indices), sizes
            )
            cum_mass = np.interp(
                starts + offsets, self._words_before, self._mass_before
            )
            priors = (np.diff(cum_mass) / (cum_mass[:, -1:] - cum_mass[:, :1])).astype(
                np.float32
            )
            n_shapes += len(starts)

            is_internal = np.diff(offsets) > 1
            starts = (starts + offsets[:, :-1])[is_internal]
            sizes = np.diff(offsets)[is_internal]
            next_count_start = self._words_before[
                np.searchsorted(self._words_before, starts, "right")
            ]
            shape_keys = np.where(starts + sizes <= next_count_start, -sizes, starts)
            _, unique_indices, shapes = np.unique(
                shape_keys, return_index=True, return_inverse=True
            )
            child_shapes = np.full(is_internal.shape, -1, np.int32)
            child_shapes[is_internal] = n_shapes + shapes
            shapes_by_depth.append(
                (priors, offsets[:, :-1].astype(np.int32), child_shapes)
            )
            starts = starts[unique_indices, None]
            sizes = sizes[unique_indices, None]
        return _NodeShapes(*map(np.concatenate, zip(*shapes_by_depth)))


class Model:
    """A hierarchical softmax over hashed features.

    ``weights`` has one row of `BRANCHING_FACTOR` logits per hash bucket, shared by all levels.
    """

    def __init__(self, slot_table: SlotTable, weights: np.ndarray):
        self.outcomes = slot_table
        self.weights = weights
        slot_probs = (slot_table.masses / slot_table.masses.sum()).astype(np.float32)
        self._slot_priors = slot_probs.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR)
        self._class_prior = self._slot_priors.sum(axis=1)[None]

    def copy(self) -> "Model":
        """Return a model with an independent copy of the weights."""
        return Model(self.outcomes, _copy_cache_aligned(self.weights))

    def log10_per_count(
        self, tokens: TokenBatch, contexts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return ``log10(P(slot | context) / slot mass)`` for each token.

        Pass ``contexts`` to reuse a precomputed result of `hash_contexts`.
        """
        slots = self.outcomes.slots(tokens)
        contexts = hash_contexts(tokens) if contexts is None else contexts
        levels = self._slot_levels(
            _append_previous_slot(contexts, tokens, slots), slots
        )
        return sum(map(self._log10_chances, levels)) - np.log10(
            self.outcomes.masses.take(slots)
        )

    def log10_word_gains(self, trees: WordTrees, words: WordOccurrences) -> np.ndarray:
        """Return ``log10(P(word | slot, context) / P_unigram(word | slot))`` for each word."""
        gains = np.zeros(len(words.ranks))
        for active, level in trees.levels(words):
            gains[active] += np.log10(self._gains(level))
        return gains

    def learn(
        self,
        tokens: TokenBatch,
        contexts: np.ndarray,
        visits: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Train slot prediction with shuffled minibatch SGD, updating ``visits`` in place.

        As in AdaGrad, each row's step size decays with the square root of its visit count.
        """
        slots = self.outcomes.slots(tokens)
        order = np.random.default_rng(0).permutation(len(slots))
        contexts = _append_previous_slot(contexts, tokens, slots).take(order, axis=0)
        for level in self._slot_levels(contexts, slots.take(order)):
            self._descend(level, visits, learning_rate)

    def learn_words(
        self,
        trees: WordTrees,
        words: WordOccurrences,
        visits: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Train word prediction within slots, in the same way as `learn`."""
        order = np.random.default_rng(0).permutation(len(words.ranks))
        for _, level in trees.levels(
            WordOccurrences(*(field.take(order, axis=0) for field in words))
        ):
            self._descend(level, visits, learning_rate)

    def _slot_levels(
        self, contexts: np.ndarray, slots: np.ndarray
    ) -> Iterator[_TreeLevel]:
        classes = slots // BRANCHING_FACTOR
        root = np.zeros_like(slots)
        yield _TreeLevel(
            contexts, root + BRANCHING_FACTOR, root, classes, self._class_prior
        )
        yield _TreeLevel(
            contexts,
            classes,
            classes,
            slots - classes * BRANCHING_FACTOR,
            self._slot_priors,
        )

    def _log10_chances(self, level: _TreeLevel) -> np.ndarray:
        target_priors = level.priors.take(
            level.shapes * BRANCHING_FACTOR + level.truths
        )
        return np.log10(self._gains(level) * target_priors)

    @cached_property
    def _factors(self) -> np.ndarray:
        """The exponentiated weights, cached so that scoring only needs to multiply."""
        factors = _copy_cache_aligned(self.weights)
        return np.exp(factors.clip(-_MAX_WEIGHT, _MAX_WEIGHT, factors), factors)

    def _gains(self, level: _TreeLevel) -> np.ndarray:
        """Return the ratio of each target's predicted probability to its unigram prior."""
        target_odds, normalizers = np.empty((2, len(level.truths)))
        for batch_slice, features, target_indices in self._minibatches(level):
            odds = self._factors.take(features[0], axis=0)
            for rows in features[1:]:
                odds *= self._factors.take(rows, axis=0)
            target_odds[batch_slice] = odds.take(target_indices)
            odds *= level.priors.take(level.shapes[batch_slice], axis=0)
            normalizers[batch_slice] = odds @ _ONES
        return target_odds / normalizers

    def _descend(
        self, level: _TreeLevel, visits: np.ndarray, learning_rate: float
    ) -> None:
        vars(self).pop("_factors", None)
        for batch_slice, features, target_indices in self._minibatches(level):
            total_visits, batch_visits, duplicate_indices = _record_visits(
                visits, features.ravel()
            )
            step_sizes = learning_rate / np.sqrt(
                (_PRIOR_VISITS + total_visits).astype(np.float32)
            )
            # Summed updates to a row repeated in a minibatch would overshoot, so cap at their mean.
            step_sizes = np.minimum(
                step_sizes, 1 / batch_visits.astype(np.float32)
            ).reshape(features.shape)

            rows = self.weights.take(features, axis=0)
            logits = np.add.reduce(rows)
            if max(logits.max(), -logits.min()) > _MAX_LOGIT:
                logits.clip(-_MAX_LOGIT, _MAX_LOGIT, logits)
            gradient = np.exp(logits, logits)
            gradient *= level.priors.take(level.shapes[batch_slice], axis=0)
            # Fold the softmax normalization into the step sizes, which have far fewer elements.
            normalizers = gradient @ _ONES
            gradient.ravel()[target_indices] -= normalizers
            step_sizes /= -normalizers

            for feature_rows, step_size in zip(rows, step_sizes):
                feature_rows += np.einsum("t,tw->tw", step_size, gradient)
            # Whole-row writes are fast but last-write-wins, so re-add the overwritten updates.
            self.weights.view(_ROW_DTYPE).put(features, rows.view(_ROW_DTYPE))
            lost_updates = gradient.take(duplicate_indices, axis=0, mode="wrap")
            lost_updates = np.einsum(
                "t,tw->tw", step_sizes.take(duplicate_indices), lost_updates
            )
            _add_to_rows(self.weights, features.take(duplicate_indices), lost_updates)

    def _minibatches(
        self, level: _TreeLevel
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each minibatch's token slice, feature row indices and flat target indices."""
        for start in range(0, len(level.truths), _HASH_BATCH_SIZE):
            hash_slice = slice(start, start + _HASH_BATCH_SIZE)
            hashes = level.contexts[hash_slice].T.astype(np.uint64, order="C")
            hashes += mix64(level.names[hash_slice].astype(np.uint64))
            hashes = mix64(hashes).view(np.int64)
            for offset in range(0, hashes.shape[1], MINIBATCH_SIZE):
                features = hashes[:, offset : offset + MINIBATCH_SIZE] & (
                    len(self.weights) - 1
                )
                batch_slice = slice(start + offset, start + offset + MINIBATCH_SIZE)
                yield batch_slice, features, _ROW_OFFSETS[
                    : features.shape[1]
                ] + level.truths[batch_slice]


def _copy_cache_aligned(weights: np.ndarray) -> np.ndarray:
    """Return a copy aligned so that each row spans two cache lines rather than three."""
    buffer = np.empty(weights.nbytes + _ROW_DTYPE.itemsize, np.uint8)
    aligned = np.ndarray(
        weights.shape, np.float32, buffer, -buffer.ctypes.data % _ROW_DTYPE.itemsize
    )
    aligned[:] = weights
    return aligned


def _record_visits(
    visits: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Increment ``visits`` in place for each entry of ``rows``.

    Returns each entry's total visit count, its count within ``rows``, and the indices of the
    entries that occur again later in ``rows``.
    """
    previous_visits = visits.take(rows)
    positions = np.arange(len(rows), dtype=visits.dtype)
    visits[rows] = positions
    last_positions = visits.take(rows)
    batch_visits = np.bincount(last_positions).astype(visits.dtype).take(last_positions)
    visits[rows] = total_visits = previous_visits + batch_visits
    return total_visits, batch_visits, np.flatnonzero(last_positions != positions)


def _add_to_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add float32 ``values`` into ``table[rows]``, accumulating over duplicate rows.

    NumPy's scatter is only fast in one dimension, and a complex64 view adds two floats at a time.
    """
    flat_indices = rows[:, None] * (BRANCHING_FACTOR // 2) + np.arange(
        BRANCHING_FACTOR // 2
    )
    np.add.at(
        table.view(np.complex64).ravel(),
        flat_indices.ravel(),
        values.view(np.complex64).ravel(),
    )


def hash_contexts(tokens: TokenBatch) -> np.ndarray:
    """Hash each token's preceding words in its text, with one column per `CONTEXT_OFFSETS` entry."""
    lagged_ids = [tokens.ids]
    for _ in range(max(map(max, CONTEXT_OFFSETS))):
        lagged_ids.append(
            _lag_within_text(lagged_ids[-1], tokens.sizes, _START_OF_TEXT)
        )
    contexts = np.empty((len(tokens.ids), len(CONTEXT_OFFSETS)), np.uint32)
    for feature_index, lags in enumerate(CONTEXT_OFFSETS):
        context_hash = np.uint64(feature_index + 1)
        for lag in lags:
            context_hash = mix64(context_hash + lagged_ids[lag].view(np.uint64))
        contexts[:, feature_index] = context_hash
    return contexts


def _append_previous_slot(
    contexts: np.ndarray, tokens: TokenBatch, slots: np.ndarray
) -> np.ndarray:
    """Append the previous token's slot as a feature, which is informative even for unseen words."""
    return np.column_stack(
        [contexts, _lag_within_text(slots.astype(np.uint32), tokens.sizes, NUM_SLOTS)]
    )


def _lag_within_text(
    values: np.ndarray, sizes: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` at the start of a text."""
    lagged = np.roll(values, 1)
    lagged[sizes_to_offsets(sizes)[:-1]] = fill_value
    return lagged
