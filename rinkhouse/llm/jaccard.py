"""Near-duplicate detection via a self-join on the Jaccard similarity of word n-grams.

1. Compute a MinHash signature for each text, split it into LSH bands, and deduplicate exact copies.
2. Shuffle on the band hashes to form buckets. Buckets with the same minimum node id are merged
   into one *LSH group*, so that a text is shuffled a few times instead of once per band.
3. Partition each group into blocks of bounded size. Each task takes a pair of blocks (a *tile*),
   verifies its candidate pairs on the full n-gram sets with a matrix product, and returns one row
   per text: its link count and a text that it is connected to. Pairs are never materialized.
4. Compute the connected components of those rows to get the clusters.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from rinkhouse.llm.batches import (
    list_array,
    map_texts,
    mix64,
    sizes_to_offsets,
    chunk_texts,
    positions_within_groups,
    split_words,
    struct_array,
    hash_windows,
)
from rinkhouse.llm.columns import (
    digest,
    make_struct,
    text_or_empty,
    with_struct_fields,
    join_salted_lookup,
)
from rinkhouse.llm.components import connected_components
from rinkhouse.operators.joins import join_lookup, unique_column_name
from rinkhouse.sources.folders import materialize

_SIGNATURE = "struct<n_grams: long, bands: array<long>>"
_CELLS_PER_PRODUCT = 1 << 22
_MARKS = 1 << 22


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking documents whose ``n``-gram Jaccard similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs with higher probability. Pairs below the threshold are never linked. The signature has at
    most ``max_hashes`` values. A block holds up to about ``block_texts`` texts and ``block_grams``
    n-grams, which bounds task memory without affecting the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    seed: int = 0
    block_texts: int = 1024
    block_grams: int = 1_000_000

    def __post_init__(self):
        if self.n < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "n must be positive, the threshold in (0, 1] and recall in (0, 1)."
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the ``(bands, rows per band)`` that meet the recall with fewest false positives.

        A pair with similarity ``s`` misses all bands with probability ``(1 - s ** rows) ** bands``.
        More rows make that curve steeper, so use as many as fit in the signature.
        """
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if (1 - self.threshold**rows) ** bands <= 1 - self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


def cluster_near_duplicates(
    documents: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each document's ``n_links`` and its cluster, a connected component of the link graph.

    ``class_id`` is the minimum id in the cluster and ``class_size`` is its row count. Words are
    split on ASCII whitespace, with A-Z lower-cased, and a text with fewer than ``n`` words is a
    single n-gram. Texts without words, including nulls, have no links. Every row counts as a
    document, so duplicate rows are linked like any other copies. ``class_id`` is null only if all
    ids in the cluster are null.
    """
    key = digest(text_or_empty(text))
    cluster_col = unique_column_name("class", documents)
    clusters_df, texts_df = _cluster_documents(documents, key, config, id_col, text)
    clustered_df = join_salted_lookup(
        documents, key, clusters_df, cluster_col, col(id_col), texts_df
    )
    cluster = col(cluster_col)
    columns = {
        "class_id": coalesce(cluster["class_id"], id_col),
        "class_size": coalesce(cluster["class_size"], lit(1)),
        "n_links": coalesce(cluster["n_links"], lit(0)),
    }
    return clustered_df.withColumns(columns).drop(cluster_col)


def drop_near_duplicates(
    documents: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one minimum-id row, unchanged, per `cluster_near_duplicates` cluster.

    Linked texts are hashed into 2 ** 22 slots to form a broadcast prefilter of bounded size.
    Documents that hash to an unused slot have no links and are kept without being shuffled.
    """
    key = digest(text_or_empty(text))
    cluster_col = unique_column_name("class", documents)
    clusters_df, texts_df = _cluster_documents(documents, key, config, id_col, text)
    prefilter_df = clusters_df.select(
        pmod(F.hash("key"), lit(_MARKS)).alias(cluster_col)
    ).distinct()
    unlinked_df, candidates_df = (
        documents.join(
            broadcast(prefilter_df),
            pmod(F.hash(key), lit(_MARKS)) == col(cluster_col),
            how,
        )
        for how in ("left_anti", "left_semi")
    )
    clustered_df = join_salted_lookup(
        candidates_df, key, clusters_df, cluster_col, col(id_col), texts_df
    )
    return unlinked_df.union(
        _keep_cluster_representatives(clustered_df, cluster_col, id_col)
    )


def _keep_cluster_representatives(
    clustered_df: DataFrame, cluster_col: str, id_col: str
) -> DataFrame:
    """Return the rows whose ``cluster_col`` struct is null, plus one representative per cluster."""
    cluster = col(cluster_col)
    document = struct("*").dropFields(cluster_col)
    is_representative = cluster["leads"] & col(id_col).eqNullSafe(cluster["class_id"])
    dedup_status = make_struct(
        stays=cluster.isNull() | is_representative, component=cluster["component"]
    )
    # This step blocks predicate pushdown, so both downstream branches reuse one shuffle of texts.
    retained_df = with_struct_fields(
        clustered_df, struct(dedup_status.alias(cluster_col))
    ).filter(cluster["stays"])
    # Duplicate rows tie for the minimum id, so deduplicate to one row per cluster.
    representatives_df = (
        retained_df.select(
            cluster["component"].alias("component"), document.alias("document")
        )
        .filter(isnotnull("component"))
        .dropDuplicates(["component"])
    )
    return (
        retained_df.filter(cluster["component"].isNull())
        .drop(cluster_col)
        .union(representatives_df.select("document.*"))
    )


def _cluster_documents(
    documents: DataFrame, key: Column, config: JaccardJoinConfig, id_col: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `_assign_clusters` and `_get_distinct_texts`."""
    texts_df = _get_distinct_texts(documents, key, config, id_col, text)
    raw_texts_df = documents.select(
        key.alias("key"), col(text).cast("binary").alias("text")
    )
    links = materialize(
        _find_similarity_edges(
            _assign_lsh_groups(texts_df, config), raw_texts_df, config
        ),
        "links",
    )
    return materialize(_assign_clusters(texts_df, links), "classes"), texts_df


def _get_distinct_texts(
    documents: DataFrame, key: Column, config: JaccardJoinConfig, id_col: str, text: str
) -> DataFrame:
    """Return each distinct text's ``key``, ``count``, ``least_id``, signature and ``node`` id."""
    signature = map_texts(col(text), _SIGNATURE, lambda: _MinHash(config).sign)
    signatures_df = documents.select(key, id_col, signature).toDF(
        "key", "id", "signature"
    )
    texts_df = signatures_df.groupBy("key").agg(
        count("*").alias("count"),
        F.min("id").alias("least_id"),
        any_value("signature.n_grams").alias("n_grams"),
        any_value("signature.bands").alias("bands"),
    )
    return materialize(
        texts_df.withColumn("node", monotonically_increasing_id()), "signatures"
    )


def _assign_lsh_groups(texts_df: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the texts that share an LSH bucket, with their group memberships in ``seats``.

    Each membership holds the group's minimum node id (``anchor``), its number of ``blocks``, and
    the bands whose buckets assigned the text to that group (``own_bands``).
    """
    bands_df = texts_df.select(
        "node", "n_grams", posexplode("bands").alias("band", "bucket")
    )
    buckets_df = bands_df.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("count")
    )
    buckets_df = materialize(buckets_df.filter("count > 1"), "buckets")
    members_df = (
        join_lookup(bands_df, buckets_df.drop("count"), "bucket", key_counts=buckets_df)
        .groupBy("anchor", "node", "n_grams")
        .agg(collect_list("band").alias("own_bands"))
    )
    members_df = materialize(members_df, "neighbourhoods")
    required_blocks = greatest(
        count("*") / config.block_texts, F.sum("n_grams") / config.block_grams
    )
    n_blocks = least(ceil(required_blocks), count("*")).alias("blocks")
    large_groups_df = (
        members_df.groupBy("anchor")
        .agg(count("*").alias("count"), n_blocks)
        .filter("blocks > 1")
    )
    large_groups_df = materialize(large_groups_df, "large-neighbourhoods")
    membership = struct(
        "anchor", coalesce("blocks", lit(1)).alias("blocks"), "own_bands"
    )
    return (
        join_lookup(
            members_df,
            large_groups_df.drop("count"),
            "anchor",
            "left",
            key_counts=large_groups_df,
        )
        .groupBy("node")
        .agg(collect_list(membership).alias("seats"))
        .join(texts_df.select("node", "key", "count", "bands"), "node")
    )


def _find_similarity_edges(
    memberships_df: DataFrame, raw_texts_df: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return, per tile, each linked ``node``, its ``links`` count and local root (``other``)."""
    distinct_texts_df = raw_texts_df.groupBy("key").agg(any_value("text").alias("text"))
    replicated_df = (
        memberships_df.join(distinct_texts_df, "key")
        .select("node", "count", "bands", "text", inline("seats"))
        .withColumn("block", pmod(xxhash64("node"), col("blocks")))
        .withColumn("met", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, config)

    tiles = replicated_df.drop("met", "blocks").groupBy("anchor", "low", "high")
    return tiles.applyInArrow(verify_tile, "node long, other long, links long")


def _assign_clusters(texts_df: DataFrame, links: DataFrame) -> DataFrame:
    """Cluster the texts that have a link or an exact duplicate. ``leads`` flags representatives."""
    components_df = connected_components(
        links.filter("node != other").select("node", "other")
    )
    link_counts_df = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "node")
    )
    members_df = (
        texts_df.filter("n_grams > 0")
        .join(link_counts_df, "node", "left")
        .select(
            "key",
            "count",
            "least_id",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("count") - 1).alias("n_links"),
        )
    )
    members_df = materialize(members_df.filter("n_links > 0"), "class-members")
    sort_key = struct(isnull("least_id"), "least_id", "key")
    representatives_df = members_df.groupBy("component").agg(
        F.min(sort_key).alias("head"),
        F.sum("count").alias("class_size"),
        count("*").alias("count"),
    )
    representatives_df = materialize(representatives_df, "class-heads")
    return join_lookup(
        members_df,
        representatives_df.drop("count"),
        "component",
        key_counts=representatives_df,
    ).select(
        "key",
        "component",
        "n_links",
        "class_size",
        col("head.least_id").alias("class_id"),
        (col("head.key") == col("key")).alias("leads"),
    )


def _hash_ngrams(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all n-grams, including duplicates, and the count per text."""
    words = split_words(texts)
    # Zero-pad each text so n-grams never cross text boundaries and short texts form one n-gram.
    pad_offsets = (n - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + (n - 1) * len(texts), np.uint64)
    padded[np.arange(len(words.hashes)) + np.repeat(pad_offsets, words.counts)] = (
        words.hashes
    )
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    starts = np.repeat(
        words.bounds[:-1] + pad_offsets, counts
    ) + positions_within_groups(counts)
    return mix64(hash_windows(padded, n)[starts]), counts


class _MinHash:
    """Computes MinHash signatures with one 32-bit multiplicative permutation per hash."""

    def __init__(self, config: JaccardJoinConfig):
        self._n = config.n
        rng = np.random.default_rng(config.seed)
        self._multipliers = (
            rng.integers(1 << 32, size=config.banding(), dtype=np.uint32) | 1
        )

    def sign(self, texts: list[bytes]) -> pa.StructArray:
        ngrams, counts = _hash_ngrams(texts, self._n)
        ngrams, offsets = (
            ngrams.astype(np.uint32),
            sizes_to_offsets(counts[counts > 0])[:-1],
        )
        n_bands = len(self._multipliers)
        bands = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))[:, None]
        for row in self._multipliers.T:
            min_hashes = np.array(
                [
                    np.minimum.reduceat(ngrams * multiplier, offsets)
                    for multiplier in row
                ]
            )
            bands = mix64(bands + min_hashes)
        bands_by_text = list_array(
            n_bands * (counts > 0), bands.T.ravel().view(np.int64)
        )
        return struct_array(n_grams=counts, bands=bands_by_text)


def _verify_candidates(tile: pa.Table, config: JaccardJoinConfig) -> pa.Table:
    """Link the candidate pairs that meet the threshold, across two blocks or within one."""
    nodes, row_counts, block = (
        tile[name].to_numpy() for name in ("node", "count", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    linked = _get_owned_candidate_pairs(tile, left, right)
    if low == high:
        linked = np.triu(linked, 1)
    if linked.any():
        sizes, overlaps = _count_ngram_overlaps(tile["text"], left, right, config.n)
        linked &= (
            overlaps / (sizes[left, None] + sizes[right] - overlaps) >= config.threshold
        )
    src, dst = (
        side[indices] for side, indices in zip((left, right), np.nonzero(linked))
    )
    links = np.zeros(len(nodes), np.int64)
    np.add.at(links, src, row_counts[dst])
    np.add.at(links, dst, row_counts[src])
    roots = _roots(len(nodes), src, dst)
    has_links = links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "other": nodes[roots[has_links]],
            "links": links[has_links],
        }
    )


def _get_owned_candidate_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs whose first shared bucket is in this group, so each counts once."""
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    own_bands = tile["own_bands"].combine_chunks()
    owned_mask = np.zeros(bands.shape, bool)
    owned_mask[
        own_bands.value_parent_indices().to_numpy(), own_bands.flatten().to_numpy()
    ] = True
    candidates, seen = np.zeros((2, len(left), len(right)), bool)
    for buckets, is_owned in zip(bands.T, owned_mask.T):
        same_bucket = buckets[left, None] == buckets[right]
        candidates |= same_bucket & ~seen & is_owned[left, None]
        seen |= same_bucket
    return candidates


def _count_ngram_overlaps(
    texts: pa.ChunkedArray, left: np.ndarray, right: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and the intersection size of each left-right pair."""
    ngrams, counts = map(
        np.concatenate, zip(*(_hash_ngrams(chunk, n) for chunk in chunk_texts(texts)))
    )
    codes = pa.array(ngrams).dictionary_encode().indices.to_numpy().astype(np.int64)
    flat_indices = np.sort(
        codes * len(texts) + np.repeat(np.arange(len(texts)), counts)
    )
    codes, text_indices = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(texts)
    )
    sizes = np.bincount(text_indices, minlength=len(texts))

    # Only n-grams that occur in multiple texts contribute to an intersection.
    is_shared = np.bincount(codes)[codes] > 1
    text_indices = text_indices[is_shared]
    columns = np.cumsum(np.diff(codes[is_shared], prepend=-1) > 0) - 1
    n_columns = int(columns.max(initial=0)) + 1
    chunk_width = min(n_columns, math.ceil(_CELLS_PER_PRODUCT / len(texts)))
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, chunk_width):
        chunk_slice = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(texts), chunk_width), np.float32)
        incidence[text_indices[chunk_slice], columns[chunk_slice] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return sizes, overlaps


def _roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the minimum node in its connected component."""
    roots = np.arange(size)
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
