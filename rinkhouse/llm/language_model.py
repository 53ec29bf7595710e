"""Train the maximum-entropy language model on Spark and score documents with it.

All tokens are counted into a vocabulary that stays distributed. Training uses iterative parameter
mixing: each task runs gradient descent on its own documents starting from the broadcast weights, a
shuffle averages the updates, and the next shard of documents starts from that average. A bounded
table of common tokens is broadcast; rare tokens and their contexts are joined to the vocabulary,
then trained on and scored in the same way. Tokens are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from rinkhouse.llm.batches import (
    list_array,
    map_texts,
    sizes_to_offsets,
    chunk_texts,
    struct_array,
)
from rinkhouse.llm.maxent import (
    NUM_DEDICATED_SLOTS,
    PSEUDO_COUNT,
    NUM_SHARED_SLOTS,
    UNKNOWN_RANK,
    BRANCHING_FACTOR,
    Model,
    WordOccurrences,
    SlotTable,
    TokenBatch,
    WordTrees,
    hash_contexts,
    tokenize,
)
from rinkhouse.operators.joins import join_lookup
from rinkhouse.sources.folders import materialize

MAX_BROADCAST_TOKENS = 1 << 22

_ROWS_PER_BLOCK = 64
# A rare token plus its context takes about as many bytes as this many tokens of raw text.
_RARE_TOKEN_COST_FACTOR = 4
# Serializing each float32 block as binary avoids per-element conversion in Spark.
_UPDATES_SCHEMA = "block long, update binary"
# A token's four context hashes are packed into two longs.
_RARE_TOKEN_FIELDS = "token: long, ending: int, grams: long, skips: long"
_SCORES_SCHEMA = f"""struct<
    n_tokens: long, n_known: long, log_counts: double, per_count: double,
    rare: array<struct<{_RARE_TOKEN_FIELDS}>>>"""


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. The weight matrix has ``2 ** hash_bits`` rows.

    Each of the ``epochs`` reads every document once, split into ``averagings`` shards. A shard is
    divided into tasks of about ``tokens_per_task`` tokens, which keeps the cost of their updates a
    fixed fraction of the input size.
    """

    hash_bits: int = 18
    epochs: int = 1
    averagings: int = 2
    learning_rate: float = 0.5
    tokens_per_task: int = 4_000_000

    def __post_init__(self):
        if 1 << self.hash_bits < _ROWS_PER_BLOCK or self.averagings < 1:
            raise ValueError("Training needs at least 6 hash bits and one averaging.")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``ranked`` is the `vocabulary` with each token's ``rank`` in its slot."""

    ranked: DataFrame
    n_tokens: int
    n_distinct: int
    own_tokens: np.ndarray
    slot_masses: np.ndarray
    trees: WordTrees
    weights: np.ndarray

    @property
    def vocabulary(self) -> DataFrame:
        """The ``ending`` and ``count`` of every training ``token``."""
        return self.ranked.select("token", "ending", "count")

    def score(
        self,
        documents: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
    ) -> DataFrame:
        """Return each document's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the full text, including its end-of-text token.
        ``base_score`` is the same under a unigram model with add-0.5 smoothing over the vocabulary
        and one unknown token. A null or empty text has only the end-of-text token. Rows with null
        or duplicate ids are scored individually.

        Tokens with a relative frequency of at least ``1 / max_broadcast_tokens`` (so at most that
        many) are broadcast, along with those that have a dedicated slot. The rest are looked up
        with a join, which gives the same scores.
        """
        is_common = self._is_common(max_broadcast_tokens)
        broadcast = documents.sparkSession.sparkContext.broadcast
        vocab_bc = broadcast(self.ranked.where(is_common).toArrow())
        model_bc = broadcast(self._parts())

        def compute_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model, trees = model_bc.value
            for batch in batches:
                gains = model.log10_word_gains(trees, _unpack_rare_tokens(batch))
                yield batch.select(["row", "count"]).append_column(
                    "gain", pa.array(gains)
                )

        scores = map_texts(
            col(text_col),
            _SCORES_SCHEMA,
            lambda: _TextProcessor(vocab_bc.value, *model_bc.value).score,
        )
        scored_df = documents.select(col(id_col).alias("id"), scores.alias("scores"))
        indexed_df = scored_df.select(
            monotonically_increasing_id().alias("row"), "id", "scores.*"
        )
        indexed_df = materialize(indexed_df, "scores")

        rare_tokens_df = indexed_df.select("row", inline("rare"))
        rare_vocab_df = self.ranked.where(~is_common).select("token", "count", "rank")
        rare_scores_df = (
            join_lookup(rare_tokens_df, rare_vocab_df, "token", "left")
            .fillna(UNKNOWN_RANK, "rank")
            .mapInArrow(compute_gains, "row long, count long, gain double")
            .groupBy("row")
            .agg(
                count("count").alias("rare_known"),
                F.sum(log10(col("count") + PSEUDO_COUNT)).alias("rare_log_counts"),
                F.sum("gain").alias("rare_gain"),
            )
        )
        n_known = col("n_known") + zeroifnull("rare_known")
        unknown_log_counts = (col("n_tokens") - n_known) * math.log10(PSEUDO_COUNT)
        log_counts = (
            col("log_counts") + zeroifnull("rare_log_counts") + unknown_log_counts
        )
        smoothed_total = self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)
        return indexed_df.join(rare_scores_df, "row", "left").select(
            col("id").alias(id_col),
            "n_tokens",
            n_known.alias("n_known"),
            (log_counts - col("n_tokens") * math.log10(smoothed_total)).alias(
                "base_score"
            ),
            (log_counts + col("per_count") + zeroifnull("rare_gain")).alias("score"),
        )

    def _is_common(self, max_broadcast_tokens: int) -> Column:
        return col("is_own") | (col("count") >= self.n_tokens / max_broadcast_tokens)

    def _parts(self) -> tuple[Model, WordTrees]:
        return (
            Model(SlotTable(self.own_tokens, self.slot_masses), self.weights),
            self.trees,
        )


def train_language_model(
    documents: DataFrame,
    config: Training = Training(),
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> LanguageModel:
    """Train a language model on every token of every row, including duplicate rows.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Ids are only used to assign rows to shards. Empty input gives an empty vocabulary. Counts are
    exact; the weights depend slightly on the partitioning and on which tokens are joined rather
    than broadcast, as set by ``max_broadcast_tokens`` (see `LanguageModel.score`).
    """
    texts_df = documents.select(id_col, col(text_col).cast("binary")).toDF("id", "text")
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_tokens, "token long, ending int, count long"
    )
    vocab_df = partial_counts_df.groupBy("token").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )
    vocab_df = materialize(vocab_df, "vocabulary")

    top_tokens = vocab_df.orderBy(desc("count"), "token").take(NUM_DEDICATED_SLOTS)
    dedicated_tokens = np.array([row.token for row in top_tokens], np.int64)
    slot_window = Window.partitionBy("is_own", "ending").orderBy(desc("count"), "token")
    ranked_df = vocab_df.withColumn(
        "is_own", col("token").isin(dedicated_tokens.tolist())
    )
    ranked_df = materialize(
        ranked_df.withColumn("rank", row_number().over(slot_window) - 1), "word-ranks"
    )

    # Safe to collect: distinct counts sum to at most n_tokens, so this has O(sqrt(n_tokens)) rows.
    histogram_df = (
        ranked_df.where("NOT is_own")
        .groupBy("ending", "count")
        .agg(count("*").alias("size"))
    )
    endings, counts, sizes = (
        column.to_numpy() for column in histogram_df.toArrow().columns
    )
    trees = WordTrees(endings, counts, sizes)
    masses = np.append(trees.masses, np.zeros(NUM_DEDICATED_SLOTS))
    for slot, row in enumerate(top_tokens, NUM_SHARED_SLOTS):
        masses[slot] = row["count"] + PSEUDO_COUNT
    n_tokens = int(counts @ sizes) + sum(row["count"] for row in top_tokens)
    n_distinct = int(sizes.sum()) + len(dedicated_tokens)

    weights = np.zeros((1 << config.hash_bits, BRANCHING_FACTOR), np.float32)
    model = LanguageModel(
        ranked_df, n_tokens, n_distinct, dedicated_tokens, masses, trees, weights
    )
    is_common = model._is_common(max_broadcast_tokens)
    common_vocab = ranked_df.where(is_common).toArrow()
    rare_vocab_df = (
        ranked_df.where(~is_common).select("token", "rank")
        if len(common_vocab) < n_distinct
        else None
    )
    workloads = max(n_tokens, 1), _RARE_TOKEN_COST_FACTOR * (
        n_tokens - common_vocab["count"].to_numpy().sum()
    )
    task_counts = [
        math.ceil(workload / config.averagings / config.tokens_per_task)
        for workload in workloads
    ]
    for epoch in range(config.epochs):
        shard_id = pmod(xxhash64("id", "text", lit(epoch)), lit(config.averagings))
        for shard in range(config.averagings):
            shard_df = texts_df.where(shard_id == shard).select("text")
            update = _compute_mean_update(
                shard_df,
                rare_vocab_df,
                (common_vocab, *model._parts()),
                config,
                task_counts,
            )
            model = replace(model, weights=model.weights + update)
    return model


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(
        tokens: np.ndarray, endings: np.ndarray, counts: np.ndarray | None = None
    ) -> tuple:
        codes, unique_tokens = pd.factorize(tokens)
        unique_token_endings = np.empty(len(unique_tokens), np.int32)
        unique_token_endings[codes] = endings
        return (
            unique_tokens,
            unique_token_endings,
            np.bincount(codes, counts).astype(np.int64),
        )

    for batch in batches:
        partial_counts = [
            aggregate_counts(*tokenize(chunk)[:2])
            for chunk in chunk_texts(batch["text"])
        ]
        columns = aggregate_counts(*map(np.concatenate, zip(*partial_counts)))
        yield pa.record_batch(list(columns), names=["token", "ending", "count"])


def _compute_mean_update(
    texts_df: DataFrame,
    rare_vocab_df: DataFrame | None,
    initial_state: tuple,
    config: Training,
    task_counts: list[int],
) -> np.ndarray:
    """Average the tasks' weight deltas, weighting each row by the task's visit count for it.

    Each row of an update holds the weighted delta followed by the visit count, and updates are
    shuffled in blocks. ``rare_vocab_df`` holds the ranks of the tokens missing from the vocabulary
    table in ``initial_state``, or is None if there are none.
    """
    n_text_tasks, n_rare_tasks = task_counts
    state_bc = texts_df.sparkSession.sparkContext.broadcast(initial_state)
    shape = (
        (1 << config.hash_bits) // _ROWS_PER_BLOCK,
        _ROWS_PER_BLOCK * (BRANCHING_FACTOR + 1),
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_vocab, initial_model, trees = state_bc.value
        model = initial_model.copy()
        visits = np.zeros(len(initial_model.weights), np.int32)
        processor = _TextProcessor(common_vocab, model, trees)
        for batch in batches:
            processor.learn(batch, visits, config.learning_rate)
        visit_weights = visits.astype(np.float32)[:, None]
        model.weights -= initial_model.weights
        model.weights *= visit_weights
        yield _split_into_blocks(
            np.hstack([model.weights, visit_weights]).reshape(shape)
        )

    def extract_rare_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor = _TextProcessor(*state_bc.value)
        for batch in batches:
            yield from map(processor.rare, chunk_texts(batch["text"]))

    def sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _split_into_blocks(_sum_blocks(batches, shape))

    updates_df = texts_df.coalesce(n_text_tasks).mapInArrow(
        train_partition, _UPDATES_SCHEMA
    )
    if rare_vocab_df is not None:
        # Rare tokens cannot be hot keys. A sort-merge join would feed them to SGD in sorted runs.
        rare_tokens_df = texts_df.mapInArrow(
            extract_rare_tokens, f"struct<{_RARE_TOKEN_FIELDS}>"
        )
        joined_df = rare_tokens_df.join(rare_vocab_df.hint("shuffle_hash"), "token")
        updates_df = updates_df.union(
            joined_df.coalesce(n_rare_tasks).mapInArrow(
                train_partition, _UPDATES_SCHEMA
            )
        )
    updates_df = updates_df.repartition("block").mapInArrow(
        sum_updates, _UPDATES_SCHEMA
    )
    update = _sum_blocks(updates_df.toArrow().to_batches(), shape).reshape(
        -1, BRANCHING_FACTOR + 1
    )
    state_bc.destroy()
    return update[:, :BRANCHING_FACTOR] / np.maximum(update[:, BRANCHING_FACTOR:], 1)


def _split_into_blocks(update: np.ndarray) -> pa.RecordBatch:
    block_ids = np.flatnonzero(update.any(axis=1))
    values = pa.array(
        [update[block_id].tobytes() for block_id in block_ids], pa.binary()
    )
    return pa.record_batch({"block": block_ids, "update": values})


def _sum_blocks(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    update = np.zeros(shape, np.float32)
    for batch in batches:
        for block_id, values in zip(batch["block"].to_pylist(), batch["update"]):
            update[block_id] += np.frombuffer(values.as_buffer(), np.float32)
    return update


def _unpack_rare_tokens(batch: pa.RecordBatch) -> WordOccurrences:
    """Unpack rare tokens that have been joined to their ranks."""
    contexts = np.column_stack([batch["grams"].to_numpy(), batch["skips"].to_numpy()])
    return WordOccurrences(
        contexts.view(np.uint32), batch["ending"].to_numpy(), batch["rank"].to_numpy()
    )


def _pack_rare_tokens(
    tokens: TokenBatch, contexts: np.ndarray, mask: np.ndarray
) -> pa.StructArray:
    grams, skips = contexts[mask].view(np.int64).T
    return struct_array(
        token=tokens.ids[mask], ending=tokens.endings[mask], grams=grams, skips=skips
    )


class _TextProcessor:
    """Trains on or scores texts, and extracts the tokens missing from the broadcast vocabulary."""

    def __init__(self, common_vocab: pa.Table, model: Model, trees: WordTrees):
        self._model, self._trees = model, trees
        self._common = pd.Index(common_vocab["token"].to_numpy())
        self._ranks = common_vocab["rank"].to_numpy()
        # Missing tokens get index -1, which selects the defaults appended here.
        self._log_counts = np.append(
            np.log10(common_vocab["count"].to_numpy() + PSEUDO_COUNT), 0
        )
        self._in_tree = np.append(~common_vocab["is_own"].to_numpy(), False)

    def learn(
        self, batch: pa.RecordBatch, visits: np.ndarray, learning_rate: float
    ) -> None:
        """Train on a batch of either texts or rare tokens joined to their ranks."""
        if "rank" in batch.column_names:
            self._model.learn_words(
                self._trees, _unpack_rare_tokens(batch), visits, learning_rate
            )
            return
        for chunk in chunk_texts(batch["text"]):
            tokens, contexts, vocab_indices = self._read(chunk)
            self._model.learn(tokens, contexts, visits, learning_rate)
            words = self._words(tokens, contexts, vocab_indices)
            self._model.learn_words(self._trees, words, visits, learning_rate)

    def rare(self, texts: list[bytes]) -> pa.RecordBatch:
        tokens, contexts, vocab_indices = self._read(texts)
        return pa.RecordBatch.from_struct_array(
            _pack_rare_tokens(tokens, contexts, vocab_indices < 0)
        )

    def score(self, texts: list[bytes]) -> pa.StructArray:
        tokens, contexts, vocab_indices = self._read(texts)
        words = self._words(tokens, contexts, vocab_indices)
        text_offsets = sizes_to_offsets(tokens.sizes)[:-1]
        per_count = self._model.log10_per_count(tokens, contexts)
        per_count[self._in_tree[vocab_indices]] += self._model.log10_word_gains(
            self._trees, words
        )
        n_rare = np.add.reduceat(vocab_indices < 0, text_offsets, dtype=np.int64)
        return struct_array(
            n_tokens=tokens.sizes,
            n_known=tokens.sizes - n_rare,
            log_counts=np.add.reduceat(self._log_counts[vocab_indices], text_offsets),
            per_count=np.add.reduceat(per_count, text_offsets),
            rare=list_array(
                n_rare, _pack_rare_tokens(tokens, contexts, vocab_indices < 0)
            ),
        )

    def _read(self, texts: list[bytes]) -> tuple[TokenBatch, np.ndarray, np.ndarray]:
        tokens = tokenize(texts)
        return tokens, hash_contexts(tokens), self._common.get_indexer(tokens.ids)

    def _words(
        self, tokens: TokenBatch, contexts: np.ndarray, vocab_indices: np.ndarray
    ) -> WordOccurrences:
        positions = np.flatnonzero(self._in_tree[vocab_indices])
        return WordOccurrences(
            contexts.take(positions, axis=0),
            tokens.endings[positions],
            self._ranks[vocab_indices[positions]],
        )
