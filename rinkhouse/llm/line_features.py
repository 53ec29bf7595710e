"""Language-agnostic numeric features for lines of text, computed without a vocabulary."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd

from rinkhouse.llm.batches import (
    mix64,
    sizes_to_offsets,
    positions_within_groups,
    split_words,
    hash_windows,
)

# ASCII character classes; any ASCII byte not listed here is a symbol.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".?",
    "exclamation": "!",
    "punctuation": ",;:'\"()-",
}
_CHAR_CLASS_CODES = {
    name: code for code, name in enumerate([*_CHAR_CLASSES, "symbol", "beyond_ascii"])
}

LINE_FEATURES = (
    *(f"{char_class}_bytes" for char_class in _CHAR_CLASS_CODES),
    "length",
    "word_length",
    "starts_with_capital",
    "ends_with_stop",
    "short_words",
    "capitalised_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
)
"""Features with plural names are fractions of the line's bytes or words."""


def _classify_byte(byte: int) -> str:
    matches = (name for name, chars in _CHAR_CLASSES.items() if chr(byte) in chars)
    return next(matches, "symbol" if byte < 0x80 else "beyond_ascii")


_BYTE_TO_CLASS_CODE = bytes(
    _CHAR_CLASS_CODES[_classify_byte(byte)] for byte in range(256)
)


class LineBatch(NamedTuple):
    """The non-blank lines of a batch of texts, in order."""

    features: np.ndarray
    lengths: np.ndarray
    """Line lengths in bytes, excluding leading and trailing whitespace."""
    sizes: np.ndarray
    """The number of lines in each text."""


def extract_line_features(texts: list[bytes]) -> LineBatch:
    """Compute `LINE_FEATURES`, detecting repeated words per line and repeated trigrams per text."""
    words = split_words(texts)
    if not len(words.hashes):
        return LineBatch(
            np.zeros((0, len(LINE_FEATURES)), np.float32), words.starts, words.counts
        )
    joined = b"\n".join([b"", *texts, b""])
    class_codes = np.frombuffer(joined.translate(_BYTE_TO_CLASS_CODE), np.uint8)
    newlines = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord("\n"))
    line_bounds = np.unique(np.searchsorted(words.starts, newlines))
    first_word_indices = line_bounds[:-1]
    n_words = np.diff(line_bounds)
    starts = words.starts[first_word_indices]
    ends = words.ends[line_bounds[1:] - 1]
    lengths = ends - starts
    byte_bounds = np.column_stack([starts, ends]).ravel()

    def byte_fraction(char_class: str) -> np.ndarray:
        return (
            np.add.reduceat(
                class_codes == _CHAR_CLASS_CODES[char_class],
                byte_bounds,
                dtype=np.int32,
            )[::2]
            / lengths
        )

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_word_indices, dtype=np.int64) / n_words

    def flag_duplicates(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
        group_salts = mix64(np.arange(len(group_sizes), dtype=np.uint64))
        return pd.Index(hashes + np.repeat(group_salts, group_sizes)).duplicated()

    word_lengths = words.ends - words.starts
    is_capitalised = class_codes[words.starts] == _CHAR_CLASS_CODES["upper"]
    positions = positions_within_groups(words.counts)
    trigrams = hash_windows(np.concatenate([np.zeros(2, np.uint64), words.hashes]), 3)
    trigrams[positions < 2] = positions[positions < 2]
    # The square root spreads out small fractions, which is where prose and noise differ.
    columns = {
        f"{char_class}_bytes": np.sqrt(byte_fraction(char_class))
        for char_class in _CHAR_CLASS_CODES
    } | {
        "length": np.log(lengths) / 8,
        "word_length": np.log(mean_per_line(word_lengths)) / 2,
        "starts_with_capital": is_capitalised[first_word_indices],
        "ends_with_stop": class_codes[ends - 1] == _CHAR_CLASS_CODES["stop"],
        "short_words": mean_per_line((word_lengths >= 2) & (word_lengths <= 3)),
        "capitalised_words": mean_per_line(is_capitalised),
        "doubled_words": mean_per_line(
            (words.hashes == np.roll(words.hashes, 1)) & (positions > 0)
        ),
        "repeated_words": mean_per_line(flag_duplicates(words.hashes, n_words)),
        "repeated_trigrams": mean_per_line(flag_duplicates(trigrams, words.counts)),
    }
    features = np.stack(
        [columns[name] for name in LINE_FEATURES], axis=1, dtype=np.float32
    )
    return LineBatch(
        features, lengths, np.diff(np.searchsorted(first_word_indices, words.bounds))
    )


def add_neighbour_features(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Concatenate the features of each line, the previous line and the next line.

    Each of the three gets a bias term of 1. Neighbours are zero-padded at text boundaries.
    """
    current = np.column_stack([features, np.ones(len(features), features.dtype)])
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    offsets = sizes_to_offsets(line_counts[line_counts > 0])
    previous[offsets[:-1]] = 0
    following[offsets[1:] - 1] = 0
    return np.hstack([current, previous, following])
