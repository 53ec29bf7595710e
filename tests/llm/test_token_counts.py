"""Tests for cached token counts, using the tokenizer libraries as the reference."""

import os
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rinkhouse.llm import queries
from rinkhouse.llm.token_counts import CACHE_COLUMNS, TokenizerFile, count_tokens
from rinkhouse.sources.tables import Table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_counter(name):
    if name.endswith(".model"):
        tokenizer = SentencePieceProcessor(model_file=path_of(name))
        return lambda text: len(tokenizer.encode(text or ""))
    tokenizer = Tokenizer.from_file(path_of(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    ("name", "wordwise"),
    [
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", False),
        ("piece_bpe_32k.model", False),
    ],
)
def test_counts_match_reference_tokenizer(spark, tmp_path, name, wordwise):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        "a<|endoftext|>b <|startoftext|> <s> <|ENDOFTEXT|>",
    ]
    texts += ["it 's ΟΔΟΣ İ e\u0301 \u0301x\u2003y\x85z\x1cw\u200b", "a b", " a\n\nb "]
    rows = [(n, text, None) for n, text in enumerate(texts)] + [(None, "a b", None)] * 2
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "n_tokens", "content_digest", "id"
    )
    counts_df = count_tokens(
        documents_df, TokenizerFile.read(path_of(name), wordwise), str(tmp_path)
    )
    reference_counter = get_reference_token_counter(name)
    expected = [
        (n, len((text or "").encode()), reference_counter(text), False)
        for n, text, _ in rows
    ]
    assert collect_sorted_rows(counts_df) == in_order(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer = TokenizerFile.read(path_of(queries.TOKENIZER_FILE), wordwise=True)
    cache = Table(spark, str(tmp_path), CACHE_COLUMNS)

    def collect_counts(*texts, tokenizer_file=tokenizer):
        counts_df = count_tokens(
            create_corpus_df(spark, texts), tokenizer_file, cache.path
        )
        return [row[1:] for row in collect_sorted_rows(counts_df.drop("n_bytes"))]

    assert collect_counts() == []
    assert collect_counts("the cat", "the  cat\n") == [(2, False), (2, False)]
    assert cache.read().count() == 1
    # Overwrite the cached count with a sentinel so a cache hit can't be mistaken for re-encoding.
    cache.replace(cache.read().withColumn("n_tokens", lit(99)))
    assert collect_counts("the cat", "a dog ran") == [(99, True), (3, False)]
    assert collect_counts(
        "the cat", tokenizer_file=replace(tokenizer, wordwise=False)
    ) == [(2, False)]
    assert cache.read().count() == 3


def test_wordwise_mode_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="encodes white space"):
        TokenizerFile.read(path_of("byte_bpe_50k.json"), wordwise=True)


def test_query_counts_tokens_for_every_document(spark, league):
    reference_counter = get_reference_token_counter(queries.TOKENIZER_FILE)
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n_tokens := reference_counter(row["text"]),
            n_tokens > 2048,
        )
        for row in table_rows(league, "documents")
    ]
    assert collect_sorted_rows(
        queries.token_counts(spark, league).drop("cached")
    ) == sorted(expected)
