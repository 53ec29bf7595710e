"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised word windows (n-grams) are broadcast as a hash set. Tasks hash every
window of every document, look it up, and verify each match against the actual words, so hash
collisions cannot cause false positives. The documents are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    get,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rinkhouse.functions.binding import let
from rinkhouse.llm.batches import (
    PUNCTUATION_TRANSLATION,
    WordBatch,
    map_texts,
    split_words,
    struct_array,
    hash_windows,
)
from rinkhouse.llm.columns import make_struct, text_or_empty, total, with_struct_fields
from rinkhouse.operators.joins import unique_column_name
from rinkhouse.sources.folders import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 256 << 20

_FIXED_BYTES_PER_WINDOW = 48
_WINDOWS_SCHEMA = "array<struct<hash: long, size: int, words: binary>>"
_WINDOW_ARROW_TYPE = pa.struct(
    {"hash": pa.int64(), "size": pa.int32(), "words": pa.binary()}
)
_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_SPAN_ARROW_TYPE = pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))
_MATCHES_SCHEMA = (
    f"struct<n_words: long, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    text: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id, text`` rows.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Adds ``n_words``; ``spans``, the contiguous runs of matched words, as zero-based, end-exclusive
    word and UTF-8 byte offsets; ``n_hit``, the number of matched words; ``item_ids``, the ids of
    the matched items, as sorted strings; and ``contaminated``.

    Rows are evaluated independently, including duplicates. Null and empty texts have no words and
    never match. An item with a null id still matches but is omitted from ``item_ids``, and rows
    that share an id count as one item. If the windows exceed ``max_broadcast_bytes``, they are
    split into shards of that size, each requiring a pass over the documents. Sharding does not
    affect the result.
    """
    if window_words < 1:
        raise ValueError("A window must have at least one word.")
    matches_col = unique_column_name("found", documents)
    scanned_df = documents.withColumn(
        matches_col, array().cast(f"array<{_MATCHES_SCHEMA}>")
    )
    for shard_idx, shard in enumerate(
        _iter_window_shards(benchmark, window_words, max_broadcast_bytes)
    ):
        if shard_idx:
            scanned_df = materialize(scanned_df, "scanned")
        matches = array_append(matches_col, _match_shard(documents, text, shard))
        scanned_df = with_struct_fields(scanned_df, struct(matches.alias(matches_col)))
    spans = _merged(flatten(col(matches_col)["spans"]))
    summary = let(spans, lambda merged: _summarise_matches(col(matches_col), merged))
    return with_struct_fields(scanned_df, summary).drop(matches_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the uncontaminated documents unchanged. See `find_contamination` for options."""
    annotated_df = _annotate_contamination(documents, benchmark, **options)
    return annotated_df.filter(~col("contaminated")).select("document.*")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Remove the spans found by `find_contamination` from each document. Null texts stay null.

    The surrounding text is preserved, so the words on either side of a span become adjacent.
    """
    annotated_df = _annotate_contamination(documents, benchmark, text, **options)
    cleaned_text = when(col("contaminated"), _remove_spans(col("text"), col("spans")))
    cleaned_doc = col("document").withField(text, cleaned_text.otherwise(col("text")))
    return annotated_df.select(cleaned_doc.alias("document")).select("document.*")


def _annotate_contamination(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    nested_df = documents.select(struct("*").alias("document"), col(text).alias("text"))
    return find_contamination(nested_df, benchmark, **options)


def _iter_window_shards(
    benchmark: DataFrame, window_words: int, max_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct benchmark windows in one or more shards of up to about ``max_bytes``."""

    def extract_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_extract_windows(text, window_words) for text in texts],
            pa.list_(_WINDOW_ARROW_TYPE),
        )

    exploded = inline(map_texts(col("text"), _WINDOWS_SCHEMA, lambda: extract_batch))
    windows_df = benchmark.select(col("item_id").cast("string"), exploded).distinct()
    windows_df = materialize(windows_df, "benchmark-windows")
    row_bytes = (
        length("words")
        + octet_length(text_or_empty("item_id"))
        + _FIXED_BYTES_PER_WINDOW
    )
    n_shards = math.ceil((windows_df.agg(F.sum(row_bytes)).first()[0] or 1) / max_bytes)
    for shard_idx in range(n_shards):
        in_shard = pmod(xxhash64("hash", "item_id"), lit(n_shards)) == shard_idx
        yield windows_df.filter(in_shard).toArrow().sort_by("hash")


def _extract_windows(text: bytes, window_words: int) -> list[tuple[int, int, bytes]]:
    words = split_words([text], PUNCTUATION_TRANSLATION)
    tokens = words.data.split()
    size = min(window_words, len(tokens))
    hashes = hash_windows(words.hashes, size).view(np.int64).tolist()
    return [
        (value, size, b" ".join(tokens[i : i + size])) for i, value in enumerate(hashes)
    ]


def _match_shard(documents: DataFrame, text: str, shard: pa.Table) -> Column:
    broadcast_shard = documents.sparkSession.sparkContext.broadcast(shard)
    return map_texts(
        col(text), _MATCHES_SCHEMA, lambda: _WindowIndex(broadcast_shard.value).scan
    )


class _WindowIndex:
    """Index of windows sorted by hash, with a sparse bitmap prefilter that rejects most misses."""

    def __init__(self, windows: pa.Table):
        self._hashes = windows["hash"].to_numpy()
        self._words = windows["words"]
        self._item_ids = windows["item_id"]
        self._sizes = windows["size"].unique().to_pylist()
        self._mask = (1 << max(16, (8 * len(windows)).bit_length())) - 1
        self._flags = np.zeros(self._mask + 1, bool)
        self._flags[self._hashes & self._mask] = True

    def scan(self, texts: list[bytes]) -> pa.StructArray:
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        covered = np.zeros(len(words.hashes), bool)
        matched_ids: list[set[str | None]] = [set() for _ in texts]
        ids_by_window: dict[bytes, set[str | None]] = {}
        for size in self._sizes:
            for text_idx, start, entry_idx in self._candidates(words, size):
                window = words.data[words.starts[start] : words.ends[start + size - 1]]
                if window not in ids_by_window:
                    ids_by_window[window] = self._items_with(
                        b" ".join(window.split()), entry_idx
                    )
                if ids_by_window[window]:
                    covered[start : start + size] = True
                    matched_ids[text_idx] |= ids_by_window[window]
        spans = [
            _find_covered_spans(words, covered, text_idx) if ids else []
            for text_idx, ids in enumerate(matched_ids)
        ]
        return struct_array(
            n_words=words.counts,
            spans=pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)),
            item_ids=pa.array(
                [list(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
            ),
        )

    def _candidates(
        self, words: WordBatch, size: int
    ) -> Iterator[tuple[int, int, int]]:
        """Return the text index, start word and first index entry of each hash match."""
        hashes = hash_windows(words.hashes, size).view(np.int64)
        starts = np.flatnonzero(self._flags[hashes & self._mask])
        entry_indices = np.searchsorted(self._hashes, hashes[starts])
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        in_index = self._hashes.take(entry_indices, mode="clip") == hashes[starts]
        valid = in_index & (starts + size <= words.bounds[text_indices + 1])
        return zip(
            text_indices[valid].tolist(),
            starts[valid].tolist(),
            entry_indices[valid].tolist(),
        )

    def _items_with(self, window: bytes, entry_idx: int) -> set[str | None]:
        same_hash = slice(
            entry_idx, np.searchsorted(self._hashes, self._hashes[entry_idx], "right")
        )
        entries = zip(
            self._words[same_hash].to_pylist(), self._item_ids[same_hash].to_pylist()
        )
        return {item_id for words, item_id in entries if words == window}


def _find_covered_spans(
    words: WordBatch, covered: np.ndarray, text_idx: int
) -> list[tuple[int, int, int, int]]:
    """Return the contiguous spans of matched words in one text."""
    low = words.bounds[text_idx]
    high = words.bounds[text_idx + 1]
    byte_offset = words.origins[text_idx]
    boundaries = np.flatnonzero(np.diff(covered[low:high], prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    start_bytes = words.starts[low + starts]
    end_bytes = words.ends[low + ends - 1]
    return list(zip(starts, ends, start_bytes - byte_offset, end_bytes - byte_offset))


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which can come from different shards.

    With starts and ends sorted independently, there is a gap wherever a start is greater than the
    preceding end.
    """

    def sort_endpoints(*fields: str) -> Column:
        endpoints = transform(
            spans, lambda span: make_struct(**{name: span[name] for name in fields})
        )
        return sort_array(endpoints)

    def merge_intervals(starts: Column, ends: Column) -> Column:
        def has_gap(end: Column, start: Column) -> Column:
            return coalesce(end["end_word"] < start["first_word"], lit(True))

        return zip_with(
            F.filter(starts, lambda start, i: has_gap(get(ends, i - 1), start)),
            F.filter(ends, lambda end, i: has_gap(end, get(starts, i + 1))),
            lambda start, end: make_struct(
                first_word=start["first_word"],
                end_word=end["end_word"],
                first_byte=start["first_byte"],
                end_byte=end["end_byte"],
            ),
        )

    sorted_bounds = make_struct(
        starts=sort_endpoints("first_word", "first_byte"),
        ends=sort_endpoints("end_word", "end_byte"),
    )
    return let(
        sorted_bounds, lambda bounds: merge_intervals(bounds["starts"], bounds["ends"])
    )


def _summarise_matches(matches: Column, spans: Column) -> Column:
    return make_struct(
        n_words=matches[0]["n_words"],
        n_hit=total(
            transform(spans, lambda span: span["end_word"] - span["first_word"])
        ),
        spans=spans,
        item_ids=sort_array(array_distinct(flatten(matches["item_ids"]))),
        contaminated=F.size(spans) > 0,
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_clean_segments(data: Column) -> Column:
        starts = array_prepend(spans["end_byte"], lit(0).cast("long"))
        ends = array_append(spans["first_byte"], length(data).cast("long"))
        return zip_with(
            starts,
            ends,
            lambda start, end: substr(data, start + 1, end - start).cast("string"),
        )

    return array_join(let(text.cast("binary"), extract_clean_segments), "")
