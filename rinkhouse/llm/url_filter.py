"""Classify URLs as allowed or blocked using rules, falling back to gradient-boosted trees.

Parsing, rule matching and feature extraction are column expressions, and the model is a Spark ML
classifier trained on all labelled URLs. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from rinkhouse.functions.binding import let
from rinkhouse.llm.columns import (
    make_struct,
    text_or_empty,
    with_struct_fields,
    join_salted_lookup,
)
from rinkhouse.operators.joins import unique_column_name
from rinkhouse.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"
SUFFIX_FOLDS = 5
SMOOTHING_URLS = 10
"""Weight of the prior, in URLs, when smoothing a suffix's block rate towards the global rate."""

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A verdict for a lower-case host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host, lower-casing ASCII letters only.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, and is empty without ``://``.
    """
    return translate(
        regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1), _UPPER, _LOWER
    )


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty without ``://``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def find_matching_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties go to the first rule listed. Rules are inlined into the query plan, so this suits a
    hand-maintained list but does not scale to millions of rules.
    """

    def find_longest_match(url_parts: Column) -> Column:
        matches = (
            when(
                url_parts["host"].endswith(f".{rule.host}")
                & url_parts["path"].startswith(rule.path),
                make_struct(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict)),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        )
        return coalesce(
            *matches, lit(None).cast("struct<rule: string, verdict: string>")
        )

    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule allows or blocks; {unknown} is neither.")
    return let(
        make_struct(host=concat(lit("."), extract_host(url)), path=path_of(url)),
        find_longest_match,
    )


def extract_lexical_features(url: Column) -> dict[str, Column]:
    """Return a URL's lexical features by name. A null URL is treated as an empty string."""
    full_url = text_or_empty(url)
    host = extract_host(url)
    path = path_of(url)
    query = regexp_extract(full_url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(length(text), lit(1))

    return {
        "length": length(full_url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "digit_ratio": match_ratio(full_url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "host_hyphens": count_matches(host, "-"),
        "entropy": _entropy(full_url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, r"[^&;]+"),
        "escapes": count_matches(full_url, "%[0-9A-Fa-f]{2}"),
        "secure": lower(full_url).startswith("https://"),
    }


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted trees over lexical features and target-encoded URL suffixes.

    ``trees`` is None if the training data had only one class; every URL then scores ``block_rate``.
    """

    suffixes: DataFrame
    block_rate: float
    trees: GBTClassificationModel | None = None

    def score(self, pages: DataFrame, url_col: str = "url") -> DataFrame:
        """Add ``block_score``, the estimated probability that the URL should be blocked."""
        if self.trees is None:
            return pages.withColumn("block_score", lit(self.block_rate))
        features_col = unique_column_name("features", pages)
        probability_col = unique_column_name("chances", pages)
        model = (
            self.trees.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        model = model.setPredictionCol("").setRawPredictionCol("")
        scored = model.transform(self.with_features(pages, url_col, features_col))
        return scored.withColumn(
            "block_score", vector_to_array(probability_col)[1]
        ).drop(features_col, probability_col)

    def with_features(
        self, pages: DataFrame, url_col: str, output_col: str
    ) -> DataFrame:
        """Add the feature vector as ``output_col``.

        Suffix statistics are computed out of fold: they exclude the labelled URLs in the URL's own
        fold to prevent target leakage during training.
        """
        features = list(extract_lexical_features(col(url_col)).values())
        fold = _assign_fold(col(url_col))
        joined, stats_cols = pages, []
        for suffix in _extract_suffixes(col(url_col)):
            stats_cols.append(unique_column_name("suffix", joined))
            joined = join_salted_lookup(
                joined, suffix, self.suffixes, stats_cols[-1], col(url_col)
            )
            url_count, blocked_count = (
                zeroifnull(col(stats_cols[-1])[stat][fold])
                for stat in ("urls", "blocked")
            )
            features.append(
                (blocked_count + SMOOTHING_URLS * self.block_rate)
                / (url_count + SMOOTHING_URLS)
            )
            features.append(floor(log2(url_count + 1)))
        vector = array_to_vector(
            array(*(feature.cast("double") for feature in features))
        )
        return joined.withColumn(output_col, vector).drop(*stats_cols)


def train_url_classifier(
    labelled: DataFrame,
    n_trees: int = 12,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> UrlClassifier:
    """Train a classifier on all rows, using the ``url`` column and the boolean ``blocked`` label.

    Rows with a null label are dropped and the rest deduplicated; a URL with both labels counts once
    for each. If there are no labels, the classifier blocks nothing.
    """
    examples = labelled.select(
        text_or_empty("url").alias("url"), col("blocked").cast("int")
    )
    examples = materialize(examples.dropna().distinct(), "labelled-urls")
    block_rate = examples.agg(avg("blocked")).first()[0] or 0.0

    def sum_out_of_fold(value: Column) -> Column:
        out_of_fold_values = (
            when(col("fold") != fold, value) for fold in range(SUFFIX_FOLDS)
        )
        return array(*map(F.sum, out_of_fold_values))

    suffix_key = explode(array(*_extract_suffixes(col("url")))).alias("key")
    suffix_stats = (
        examples.select(suffix_key, _assign_fold(col("url")).alias("fold"), "blocked")
        .groupBy("key")
        .agg(
            sum_out_of_fold(lit(1)).alias("urls"),
            sum_out_of_fold(col("blocked")).alias("blocked"),
        )
    )
    untrained = UrlClassifier(materialize(suffix_stats, "url-suffixes"), block_rate)
    if block_rate in (0, 1):
        return untrained
    estimator = GBTClassifier(
        labelCol="blocked",
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        seed=0,
    )
    features = untrained.with_features(examples, "url", "features").drop("url")
    model = estimator.fit(materialize(features, "url-features"))
    return UrlClassifier(untrained.suffixes, block_rate, model)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` or null, ``block_score`` and ``verdict``.

    A matching rule sets the verdict; otherwise a URL is blocked if it scores at least
    ``threshold``. Rows are classified independently. A null URL, or one without ``://``, has an
    empty host and path and matches no rule.
    """
    url = col(url_col)
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)

    def build_result(match: Column) -> Column:
        return make_struct(
            host=extract_host(url),
            path=path_of(url),
            rule=match["rule"],
            verdict=coalesce(match["verdict"], model_verdict),
        )

    return with_struct_fields(
        classifier.score(pages, url_col),
        let(find_matching_rule(url, rules), build_result),
    )


def _extract_suffixes(url: Column) -> list[Column]:
    """Return lookup keys for the host's last one, two and three labels and the file extension."""
    suffixes = [
        substring_index(extract_host(url), ".", -n_labels) for n_labels in (1, 2, 3)
    ]
    suffixes.append(lower(regexp_extract(path_of(url), r"\.([^./]*+)\z", 1)))
    return [concat(lit(f"{kind}:"), suffix) for kind, suffix in enumerate(suffixes)]


def _assign_fold(url: Column) -> Column:
    return pmod(F.hash(text_or_empty(url)), lit(SUFFIX_FOLDS))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of a string's characters, in bits."""

    def compute_entropy(value: Column) -> Column:
        def add_term(acc: Column, character: Column) -> Column:
            probability = 1 - length(replace(value, character)) / length(value)
            return acc - probability * log2(probability)

        characters = array_remove(array_distinct(split(value, "")), "")
        return aggregate(characters, lit(0.0), add_term)

    return let(text, compute_entropy)
