"""Test NumPy tokenization and word hashing against a pure-Python reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkhouse.llm.batches import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    chunk_texts,
    split_words,
)

TEXTS_STRATEGY = st.lists(
    st.text("aAb\x00é-_ \t\n\x0b\x1c", max_size=60).map(str.encode), max_size=6
)
TOKEN_PATTERNS = {
    WHITESPACE_TRANSLATION: rb"[^\x20\x09-\x0D]+",
    PUNCTUATION_TRANSLATION: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.sampled_from(list(TOKEN_PATTERNS)))
def test_split_words_matches_regex_without_hash_collisions(texts, translation):
    words = split_words(texts, translation)
    expected = [re.findall(TOKEN_PATTERNS[translation], text.lower()) for text in texts]
    tokens = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert tokens == [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    one_byte_variants = [b"a" * i + b"b" + b"a" * (39 - i) for i in range(40)]
    reordered_or_padded = [
        b"1" * 8 + b"2" * 8 + b"3" * 8,
        b"1" * 8 + b"3" * 8 + b"2" * 8,
        b"a",
        b"a\x00",
    ]
    assert len(set(split_words(one_byte_variants + reordered_or_padded).hashes)) == 44


def test_chunk_texts_preserves_order_without_splitting_texts():
    texts = pa.array([b"ab", None, b"x" * 9, b"c"])
    assert list(chunk_texts(texts, size=4)) == [[b"ab", b""], [b"x" * 9], [b"c"]]
