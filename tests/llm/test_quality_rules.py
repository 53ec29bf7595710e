"""Tests for the quality rules, using a pure-Python reference and synthetic hosts."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rinkhouse.llm import queries, queries_sql
from rinkhouse.llm.columns import text_or_empty
from rinkhouse.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    filter_by_rules,
    compute_text_statistics,
)
from tests.llm.support import (
    NO_BROADCAST_CONFIG,
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, settings

FOOTER = "Page 12 of this site, with all its rights reserved for ever"


def expected_text_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "A\t", "#<é ", "\n", "\r\n", "\U0001f3d2"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "again " * 50_000,
        generate_text(0, 50_000),
        "line\n" * 20_000,
    ]
    stats_df = create_corpus_df(spark, texts).select(
        "doc_id", compute_text_statistics(text_or_empty("text"))
    )
    assert collect_sorted_rows(stats_df) == [
        (n, expected_text_stats(text or "")) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "changes", [{}, NO_BROADCAST_CONFIG], ids=["broadcast", "salted"]
)
def test_removes_boilerplate_lines_and_rejects_depleted_documents(spark, changes):
    footer_variant = "  PAGE 7\tof this site, with all its rights reserved for ever\r"
    rows = [(n, f"{generate_text(n, 20)}\n\n{FOOTER}", None) for n in range(3)]
    rows += [
        (3, f"{footer_variant}\n{generate_text(3, 20)}", None),
        (4, f"{generate_text(4, 11)}\n{FOOTER}", None),
    ]
    rows += [
        (5, f"{generate_text(5, 20)}\n{FOOTER}", "elsewhere"),
        (6, None, None),
        (7, "", None),
    ]
    rows += [(None, generate_text(8), None)] * 9
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "kept", "n_words", "_removed", "lines"
    )
    with settings(spark, changes):
        result_df = apply_quality_rules(documents_df)
        actual = collect_sorted_rows(
            result_df, "doc_id", "clean_text", "n_removed_words", "depleted", "kept"
        )
    assert actual == [
        *((n, f"{generate_text(n, 20)}\n", 12, False, True) for n in range(3)),
        (3, generate_text(3, 20), 12, False, True),
        (4, generate_text(4, 11), 12, True, False),
        (5, rows[5][1], 0, False, True),
        (6, None, 0, False, False),
        (7, "", 0, False, False),
        *[(None, generate_text(8), 0, False, True)] * 9,
    ]


def test_keeps_lines_not_exceeding_per_host_share_threshold(spark):
    texts = [f"{generate_text(n)}\n{FOOTER}" for n in range(5)] + [
        generate_text(n) for n in range(5, 10)
    ]
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, [*texts, "too short"]), "kept", "clean_text"
    )
    filtered_df = filter_by_rules(documents_df, QualityThresholds(line_share=0.5))
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == list(enumerate(texts))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(filtered_df))


@pytest.mark.parametrize("host_size", [500, 50_000])
def test_removes_line_in_fifty_documents_regardless_of_host_size(spark, host_size):
    texts = [f"{generate_text(n, 20 if n else 11)}\n{FOOTER}" for n in range(50)]
    texts += [generate_text(n, 10) for n in range(50, host_size)]
    affected_df = apply_quality_rules(create_corpus_df(spark, texts)).where(
        "n_removed_lines > 0 OR NOT kept"
    )
    expected = [
        (0, generate_text(0, 11), False),
        *((n, generate_text(n, 20), True) for n in range(1, 50)),
    ]
    assert collect_sorted_rows(affected_df, "doc_id", "clean_text", "kept") == expected


@pytest.mark.parametrize(
    "changes", [{}, NO_BROADCAST_CONFIG], ids=["broadcast", "salted"]
)
def test_keeps_one_document_per_near_duplicate_group(spark, tmp_path, changes):
    bodies = [
        [generate_text(base_seed + n, 20) for n in range(5)] for base_seed in (100, 200)
    ]
    texts = [*(generate_text(n) for n in range(5)), *map("\n".join, bodies)]
    expected = list(enumerate(texts))
    for body in bodies:
        for n in range(30):
            texts.append(
                "\n".join(body).replace(
                    body[n % 5], f"{body[n % 5]} {generate_text(n, 2)}"
                )
            )
    documents_df = create_corpus_df(
        spark, [f"{text}\n{FOOTER}" for text in (*texts, "little else")]
    )
    with settings(spark, changes):
        assert (
            collect_sorted_rows(filter_by_rules(documents_df), "doc_id", "text")
            == expected
        )
    for table_name in ("documents", "benchmark"):
        pq.write_table(documents_df.toArrow(), tmp_path / f"{table_name}.parquet")
    result_df = queries.quality_rule_verdicts(spark, str(tmp_path))
    assert_matches_corpus_sql(
        result_df, queries_sql.QUALITY_RULE_VERDICTS, str(tmp_path)
    )


def test_empty_input_returns_empty_result(spark):
    assert apply_quality_rules(create_corpus_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, league):
    result_df = queries.quality_rule_verdicts(spark, league)
    assert_matches_corpus_sql(result_df, queries_sql.QUALITY_RULE_VERDICTS, league)
