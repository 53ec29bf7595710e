"""Test benchmark decontamination against a brute-force n-gram comparison."""

import random
import re

import pyarrow as pa
import pytest

from rinkhouse.llm import decontamination, queries, queries_sql
from rinkhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from rinkhouse.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import in_order, get_physical_plan, collect_sorted_rows


def items(spark, *rows):
    return create_local_df(
        spark, rows, {"item_id": "bigint", "text": "string"}
    ).coalesce(1)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, benchmark):
    words, hit_positions, matched_ids = split_words(text), set(), set()
    for item_id, item_text in benchmark:
        item_words = split_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions |= set(range(i, i + ngram_size))
                matched_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(hit_positions),
        sum(i - 1 not in hit_positions for i in hit_positions),
        sorted(matched_ids),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 3_000], ids=["one set", "shards"]
)
def test_find_contamination_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(0)
    long_item = generate_text(1, 30)
    benchmark = [
        (10, long_item),
        (10, long_item),
        (9, long_item[:90]),
        (2, "Zoë écrit"),
    ]
    benchmark += [
        (3, "one"),
        (4, None),
        (5, "?!"),
        (None, generate_text(2, 12)),
        (6, generate_text(3, 40)),
    ]
    fragments = [text.upper().replace(" ", " - ") for _, text in benchmark if text]
    fragments += [long_item[:62], long_item[63:], generate_text(4, 9), "zoë, écrit"]
    texts = [" ".join(rng.choices(fragments, k=n % 5)) for n in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        long_item[:41],
        long_item[42:76],
        f"{generate_text(5, 50_000)} {long_item}",
    ]
    rows = [(n, text, None) for n, text in enumerate(texts)] + [
        (None, long_item, None)
    ] * 2
    documents = with_conflicting_columns(
        create_corpus_df(spark, rows), "spans", "n_hit", "_found"
    )
    result = find_contamination(
        documents, items(spark, *benchmark), 10, max_broadcast_bytes
    )
    actual = result.selectExpr("doc_id", "n_words", "n_hit", "size(spans)", "item_ids")
    assert collect_sorted_rows(actual) == in_order(
        (n, *brute_force_contamination(text, benchmark)) for n, text, _ in rows
    )


def test_removes_contaminated_spans_or_documents(spark):
    texts = ["Ça va: Secret, answer! Oui é secret answer", "secret question", None]
    documents = with_conflicting_columns(
        create_corpus_df(spark, texts), "contaminated", "spans"
    )
    benchmark = items(spark, (1, "secret answer"))
    cleaned = remove_contaminated_spans(documents, benchmark)
    filtered = drop_contaminated(documents, benchmark)
    assert cleaned.columns == filtered.columns == documents.columns
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (0, "Ça va: ! Oui é "),
        (1, texts[1]),
        (2, None),
    ]
    assert collect_sorted_rows(filtered, "doc_id") == [(1,), (2,)]
    plan = get_physical_plan(filtered)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_hash_collision_does_not_cause_false_positive():
    ((hash_value, ngram_size, _),) = decontamination._extract_windows(
        b"innocent words", 10
    )
    colliding_entry = {
        "hash": [hash_value],
        "size": [ngram_size],
        "words": [b"other words"],
        "item_id": ["1"],
    }
    (hits,) = (
        decontamination._WindowIndex(pa.table(colliding_entry))
        .scan([b"innocent words"])
        .to_pylist()
    )
    assert hits == {"n_words": 2, "spans": [], "item_ids": []}


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(create_corpus_df(spark, ["a b"]), items(spark)).count() == 1
    )
    assert find_contamination(
        create_corpus_df(spark, []), items(spark, (1, "a"))
    ).isEmpty()


def test_query_matches_reference_sql(spark, league):
    result = queries.benchmark_contamination(spark, league)
    assert_matches_corpus_sql(result, queries_sql.BENCHMARK_CONTAMINATION, league)
