"""Tests for URL filter rules and the tree-based URL classifier on synthetic URLs."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from rinkhouse.llm import queries
from rinkhouse.llm.url_filter import (
    classify_urls,
    extract_lexical_features,
    train_url_classifier,
)
from rinkhouse.sources.tables import create_local_df
from tests.llm.support import (
    NO_BROADCAST_CONFIG,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows, settings

LABELLED_URL_SCHEMA = {"url": "string", "blocked": "boolean"}
URL_PARSE_CASES = {
    "https://WWW.Example.NET/en/A?x=/de/#y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "ftp://net/": ("net", "/", "net/"),
    "http://example.net?next=/en/": ("example.net", "", None),
    "http://example.net:80/": ("example.net:80", "/", None),
    "http://planet/": ("planet", "/", None),
    "x://É.org/fr/\nhttp://a.net/": ("É.org", "/fr/\nhttp://a.net/", "org/fr/"),
    "http://example.com/de/"
    + "x"
    * 50_000: (
        "example.com",
        "/de/" + "x" * 50_000,
        "example.com/de/",
    ),
    "example.net/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs. Blocked URLs have a numeric host, many parameters or a bad TLD."""
    rng = random.Random(seed)
    for index in range(count):
        domain, page = generate_text(seed + index, 2).split()
        blocked_urls = [
            f"https://{rng.getrandbits(40)}.example/{page}",
            f"https://{domain}.example/{page}?a=1&b=2&c=3&d={index}",
            f"https://{domain}.invalid/{page}",
        ]
        is_blocked = index % 2 == 1
        yield (
            rng.choice(blocked_urls)
            if is_blocked
            else f"https://{domain}.example/{page}"
        ), is_blocked


def test_applies_longest_matching_rule_and_untrained_classifier_blocks_nothing(spark):
    untrained_classifier = train_url_classifier(
        create_local_df(spark, [("http://a/", None)], LABELLED_URL_SCHEMA)
    )
    pages_df = create_local_df(
        spark, [(url,) for url in URL_PARSE_CASES] * 2, {"url": "string"}
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df, "host", "rule"),
        untrained_classifier,
        queries.URL_RULES,
    )
    block_rules = ("net/", "example.com/de/")
    expected = [
        (url, *parsed, "block" if parsed[2] in block_rules else "allow")
        for url, parsed in URL_PARSE_CASES.items()
    ]
    assert collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == in_order(expected * 2)
    assert classify_urls(pages_df.limit(0), untrained_classifier).isEmpty()


def test_lexical_features(spark):
    features = extract_lexical_features(lit("https://a-1.bb/c/d%20?e=1&f#g?h"))
    row = spark.range(1).withColumns(features).first()
    assert (row.length, row.host_depth, row.path_depth, row.parameters) == (31, 2, 2, 2)
    assert (row.digit_ratio, row.host_hyphens, row.escapes, row.secure) == (
        4 / 31,
        1,
        1,
        True,
    )
    assert row.host_entropy == pytest.approx(2.2516, abs=1e-4)


def test_classifier_generalizes_to_unseen_urls(spark):
    train_df = create_local_df(
        spark, [*generate_labelled_urls(0, 400), (None, False)], LABELLED_URL_SCHEMA
    )
    classifier = train_url_classifier(train_df, n_trees=4)
    test_df = create_local_df(
        spark,
        [*generate_labelled_urls(5_000, 200), (None, None), ("", None)],
        LABELLED_URL_SCHEMA,
    )
    with settings(spark, NO_BROADCAST_CONFIG):
        conflicting_df = with_conflicting_columns(
            test_df, "features", "prediction", "_features", "_suffix"
        )
        verdicts = collect_sorted_rows(
            classify_urls(conflicting_df, classifier), "blocked", "verdict"
        )
    assert len(verdicts) == 202
    assert sum(blocked == (verdict == "block") for blocked, verdict in verdicts) >= 196


def test_query_applies_rules_and_classifier_learns_them(spark, league):
    urls = {page["page_id"]: page["url"] for page in table_rows(league, "pages")}
    classified_rows = queries.url_verdicts(spark, league).collect()
    agreements = []
    assert sorted(row.page_id for row in classified_rows) == sorted(urls)
    for row in classified_rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        predicted = "block" if row.block_score >= 0.5 else "allow"
        assert row[1:5] == (
            host.lower(),
            path,
            rule,
            matching_rules.get(rule, predicted),
        )
        agreements += [predicted == row.verdict] * bool(rule)
    assert sum(agreements) > 0.7 * len(agreements)
