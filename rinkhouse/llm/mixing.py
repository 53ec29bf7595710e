"""Temperature-based source mixing, using only built-in Spark functions.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1
keeps the natural mix and 0 weights all sources equally. The exponent is found by bisection, and
each weight becomes a token budget that is filled from a seeded permutation of the source's blocks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    ln,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rinkhouse.llm.columns import (
    make_struct,
    text_or_empty,
    join_salted_lookup,
    extract_words,
)
from rinkhouse.operators.joins import join_lookup, unique_column_name
from rinkhouse.sources.folders import materialize

BLOCK_BITS = 12
"""Each source is recursively hash-partitioned into 4,096 blocks, `NUM_LEVELS` levels deep."""
NUM_LEVELS = 3

_BISECTIONS_PER_PASS = 7
_BISECTION_PASSES = 3
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, repetition limit and size of the mixture.

    The exponent is lowered from 1 until the normalized entropy of the weights reaches ``entropy``,
    or until some source would be read more than ``max_epochs`` times, whichever comes first.
    Either may be None. The mixture has ``size`` times as many tokens as the input.
    """

    entropy: float | None = 0.98
    max_epochs: float | None = 4.0
    size: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if self.entropy is not None and not 0 <= self.entropy <= 1:
            raise ValueError(
                "The entropy is a share of the greatest possible, from 0 to 1."
            )
        if self.size <= 0:
            raise ValueError("The size must be positive.")
        if self.max_epochs is not None and self.size > self.max_epochs:
            raise ValueError(
                "No mixture of that size stays within the repetition limit."
            )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Resample the sources, returning one row per document for each epoch that includes it.

    Each source is repeated for as many full epochs as fit its budget. The remainder is filled, to
    within half a document, from its blocks in permuted order; the last block may be partial. Adds
    ``n_tokens`` (``token_count`` if given, otherwise the word count), the source's ``weight``, the
    ``exponent``, a zero-based ``epoch``, ``block``, and ``block_order``, a sort key that
    interleaves the blocks of all sources and epochs. The result depends on the seed and the rows,
    not on their partitioning.

    Null is treated as a regular source. Null or negative token counts become 0, and documents or
    sources without tokens produce no rows. Rows with the same id and text are sampled together.
    """
    raw_count = (
        F.size(extract_words(text_or_empty(text_col)))
        if token_count is None
        else token_count
    )
    n_tokens = greatest(raw_count.cast("long"), lit(0))
    join_key = make_struct(source=col(source_col))
    row_hash = xxhash64(lit(target.seed), id_col, text_col)
    position = shiftrightunsigned(row_hash, 64 - BLOCK_BITS * NUM_LEVELS)

    positions_df = documents.select(
        join_key.alias("key"), position.alias("place"), n_tokens.alias("tokens")
    )
    positions_df = materialize(positions_df, "token-places")
    sizes_df = positions_df.groupBy("key").agg(
        F.sum("tokens").alias("tokens"), count("*").alias("count")
    )
    sizes_df = materialize(sizes_df, "source-sizes")
    quotas_df = _with_epoch_cutoffs(
        compute_source_weights(sizes_df, target), positions_df, sizes_df
    )

    quota_col = unique_column_name("quota", documents)
    joined_df = join_salted_lookup(
        documents, join_key, quotas_df, quota_col, col(id_col), sizes_df
    )
    n_copies = col(quota_col)["epochs"] + (position < col(quota_col)["cut"]).cast(
        "long"
    )
    new_columns = {
        quota_col: n_copies,
        "n_tokens": n_tokens,
        "weight": col(quota_col)["weight"],
        "exponent": col(quota_col)["exponent"],
        "block": shiftright(position, BLOCK_BITS * (NUM_LEVELS - 1)),
    }
    is_sampled = (col(quota_col) > 0) & (col("n_tokens") > 0)
    epochs = when(is_sampled, sequence(lit(0), col(quota_col) - 1))
    return (
        joined_df.withColumns(new_columns)
        .withColumn("epoch", explode(epochs))
        .withColumn(
            "block_order", xxhash64(lit(target.seed), source_col, "epoch", "block")
        )
        .drop(quota_col)
    )


def compute_source_weights(sizes_df: DataFrame, target: MixTarget) -> DataFrame:
    """Drop sources without ``tokens`` and add ``exponent``, ``weight`` and ``budget`` columns."""
    sizes_df = sizes_df.filter(col("tokens") > 0)
    exponent = _bisect_exponent(sizes_df, target)
    raw_weight = F.pow("tokens", lit(exponent))
    # Sum as decimals for determinism: a sum of doubles depends on the order of addition.
    totals_df = sizes_df.agg(F.sum(raw_weight.cast("decimal(38,16)")), F.sum("tokens"))
    total_raw_weight, total_tokens = totals_df.first()
    weight = raw_weight / float(total_raw_weight or 1)
    budget = F.round(weight * (target.size * (total_tokens or 0))).cast("long")
    return sizes_df.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


def _bisect_exponent(sizes_df: DataFrame, target: MixTarget) -> float:
    """The greatest exponent that reaches the entropy, or the least within the repetition limit.

    Entropy and repetition both grow as the exponent falls. The sources stay on the cluster, so one
    pass over them tries every midpoint that the next several halvings could ask for.
    """
    low, high, n_steps = 0.0, 1.0, 1 << _BISECTIONS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        step_size = (high - low) / n_steps
        candidates_df = _evaluate_exponents(
            sizes_df, [low + step * step_size for step in range(n_steps + 1)], target
        )
        boundary = (
            candidates_df.filter("even_enough OR too_repetitive")
            .orderBy(desc("exponent"))
            .first()
        )
        if boundary is None:
            return low
        if boundary.exponent == high:
            return high
        low, high = boundary.exponent, boundary.exponent + step_size
    return high if boundary.too_repetitive else low


def _evaluate_exponents(
    sizes_df: DataFrame, exponents: list[float], target: MixTarget
) -> DataFrame:
    """Return the ``even_enough`` and ``too_repetitive`` flags for each candidate ``exponent``."""
    raw_weight = F.pow("tokens", "exponent")
    exponent = col("exponent")
    entropy = ln(F.sum(raw_weight)) - exponent * F.sum(
        raw_weight * ln("tokens")
    ) / F.sum(raw_weight)
    max_source_epochs = (
        target.size
        * F.sum("tokens")
        * F.max(raw_weight / col("tokens"))
        / F.sum(raw_weight)
    )
    meets_entropy_target = entropy + _ROUNDING_TOLERANCE >= lit(target.entropy) * ln(
        count("*")
    )
    exceeds_max_epochs = max_source_epochs - _ROUNDING_TOLERANCE > lit(
        target.max_epochs
    )
    return (
        sizes_df.select("tokens", explode(lit(exponents)).alias("exponent"))
        .groupBy("exponent")
        .agg(
            meets_entropy_target.alias("even_enough"),
            exceeds_max_epochs.alias("too_repetitive"),
        )
    )


def _with_epoch_cutoffs(
    weights_df: DataFrame, positions_df: DataFrame, sizes_df: DataFrame
) -> DataFrame:
    """Compute each source's number of full ``epochs`` and the ``cut`` for its partial epoch.

    Rows whose ``place`` is below ``cut`` are read one extra time. Each level aggregates only the
    sub-blocks of the block where the budget ran out at the previous level, so no running total
    covers more than 4,096 rows, regardless of source size.
    """
    quotas_df = weights_df.select(
        "key",
        "exponent",
        "weight",
        expr("budget div tokens").alias("epochs"),
        (col("budget") % col("tokens")).alias("unspent"),
        lit(0).cast("long").alias("cut"),
    )
    quotas_df = materialize(quotas_df, "quotas")
    passthrough_cols = ["key", "exponent", "weight", "epochs"]
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("key").orderBy("cut")
    ) - col("tokens")
    for shift in range(BLOCK_BITS * (NUM_LEVELS - 1), -1, -BLOCK_BITS):
        cutoff_block_df = (
            join_lookup(
                positions_df, quotas_df.drop("tokens"), "key", key_counts=sizes_df
            )
            .filter(shiftright("place", shift + BLOCK_BITS) == col("cut"))
            .groupBy(
                *passthrough_cols, "unspent", shiftright("place", shift).alias("cut")
            )
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("unspent", col("unspent") - preceding_tokens)
            .filter((col("unspent") >= 0) & (col("unspent") < col("tokens")))
        )
        quotas_df = materialize(cutoff_block_df, "quotas")
    should_round_up = 2 * col("unspent") >= col("tokens")
    return quotas_df.select(
        *passthrough_cols, (col("cut") + should_round_up.cast("long")).alias("cut")
    )
