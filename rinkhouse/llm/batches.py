"""Splitting and hashing the words of many texts at once, in NumPy, inside a task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 19
"""Texts are worked on in pieces of about this size, whose arrays stay in the processor's cache."""

SPACE_BYTE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finaliser.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separates: Callable[[bytes], bool]) -> bytes:
    """A translation table that lower-cases A-Z and turns separators into blanks."""
    return bytes(SPACE_BYTE if separates(bytes([n])) else n for n in range(256)).lower()


WHITESPACE_TRANSLATION = _build_translation_table(bytes.isspace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


class WordBatch(NamedTuple):
    """The words of several texts, in order."""

    data: bytes
    """All texts in UTF-8, lower-cased, with blanks for separators and between texts."""
    origins: np.ndarray
    """Where each text begins in ``data``."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    """Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``."""

    @property
    def counts(self) -> np.ndarray:
        """Each text's number of words."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """Each word's text."""
        return np.repeat(np.arange(len(self.origins)), self.counts)


def split_words(
    texts: list[bytes], folding: bytes = WHITESPACE_TRANSLATION
) -> WordBatch:
    """Find and hash the words of UTF-8 texts."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(folding)
    in_word = np.frombuffer(data, np.uint8) != SPACE_BYTE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    limits = 1 + sizes_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    )
    hashes = hash_ranges(data, starts, ends)
    return WordBatch(
        data, limits[:-1], starts, ends, hashes, np.searchsorted(starts, limits)
    )


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, read eight bytes at a time; as many must follow the last."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = ends - starts
    hashes = mix64(
        eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    if len(longer := np.flatnonzero(lengths > 8)):
        further = (lengths[longer] - 1) // 8
        owners = np.repeat(longer, further)
        skipped = 8 * (positions_within_groups(further) + 1)
        wanted = _LOW_BYTE_MASKS[np.minimum(lengths[owners] - skipped, 8)]
        parts = mix64(
            mix64(eights[starts[owners] + skipped] & wanted) + skipped.view(np.uint64)
        )
        hashes[longer] += np.add.reduceat(parts, sizes_to_offsets(further)[:-1])
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive hashes, by the position of the first."""
    windows = hashes[: max(len(hashes) - size + 1, 0)].copy()
    for step in range(1, size):
        windows *= _HASH_MULTIPLIER
        windows += hashes[step : step + len(windows)]
    return windows


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = values >> np.uint64(30)
    mixed ^= values
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive runs of these sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive runs of values as Arrow lists."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def chunk_texts(
    texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Binary texts, null as empty, in lists of about ``size`` bytes. No text is cut."""
    piece, filled = [], 0
    for text in texts:
        piece.append(text.as_py() or b"")
        filled += len(piece[-1]) + 1
        if filled >= size:
            yield piece
            piece, filled = [], 0
    if piece:
        yield piece


def map_texts(
    text: Column, returns: str, prepare: Callable[[], Callable[[list[bytes]], pa.Array]]
) -> Column:
    """A column computed from pieces of texts by the function that ``prepare`` makes per task."""

    @arrow_udf(returns)
    def from_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for batch in batches:
            yield pa.concat_arrays([compute(piece) for piece in chunk_texts(batch)])

    return from_texts(text.cast("binary"))
