"""Queries that run the operators with production settings, given a session and a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``NAME.parquet``.
`queries_sql` has DuckDB reference queries for the result columns that tests can compare exactly.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from rinkhouse.llm.columns import is_in_fold
from rinkhouse.llm.decontamination import find_contamination
from rinkhouse.llm.html_text import extract_text
from rinkhouse.llm.jaccard import cluster_near_duplicates
from rinkhouse.llm.language_model import train_language_model
from rinkhouse.llm.mixing import mix_sources
from rinkhouse.llm.quality_classifier import QualityClassifier, train_quality_classifier
from rinkhouse.llm.quality_rules import apply_quality_rules
from rinkhouse.llm.token_counts import TokenizerFile, count_tokens
from rinkhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    find_matching_rule,
    train_url_classifier,
)
from rinkhouse.sources.folders import new_scratch_path
from rinkhouse.warehouse import read_tables

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
LANGUAGE_MODEL_TEST_FOLD = 1
CLASSIFIER_TEST_FOLD = 0
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    (documents,) = read_tables(spark, data_dir, "documents")
    return cluster_near_duplicates(documents).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    The tokenizer directory defaults to ``$TOKENIZER_DIR``, and the cache to a new scratch table.
    """
    (documents,) = read_tables(spark, data_dir, "documents")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    cache_path = cache_path or new_scratch_path(spark, "token-cache")
    counts = count_tokens(
        documents, TokenizerFile.read(tokenizer_path, wordwise=True), cache_path
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the documents."""
    (documents,) = read_tables(spark, data_dir, "documents")
    held_out = is_in_fold("doc_id", LANGUAGE_MODEL_TEST_FOLD)
    model = train_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark items and a digest of the matched ids."""
    documents, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate removal counts and whether it is kept."""
    (documents,) = read_tables(spark, data_dir, "documents")
    return apply_quality_rules(documents).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "n_removed_lines", "n_removed_words"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a line classifier trained on 80% of the labels."""
    (documents,) = read_tables(spark, data_dir, "documents")
    held_out = is_in_fold("doc_id", CLASSIFIER_TEST_FOLD).alias("held_out")
    scored = quality_classifier(spark, data_dir).score(documents)
    return scored.select("doc_id", held_out, "score", "predicted")


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the labelled documents outside the test fold."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    training_labels = labels.filter(~is_in_fold("doc_id", CLASSIFIER_TEST_FOLD))
    return train_quality_classifier(documents, training_labels)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row for each time a document is sampled."""
    (documents,) = read_tables(spark, data_dir, "documents")
    return mix_sources(documents).select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "block_order",
        "weight",
        "exponent",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    (pages,) = read_tables(spark, data_dir, "pages")
    return extract_text(pages).select("page_id", "url", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Rule matches provide the training labels."""
    (pages,) = read_tables(spark, data_dir, "pages")
    blocked = find_matching_rule(col("url"), URL_RULES)["verdict"] == BLOCK
    classifier = train_url_classifier(pages.select("url", blocked.alias("blocked")))
    classified = classify_urls(pages.select("page_id", "url"), classifier, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )
