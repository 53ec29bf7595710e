"""Count tokens using a cache keyed by content digest, so that each text is encoded only once.

The cache is a table of ``tokenizer_digest, content_digest, n_tokens``. Each run joins its digests
against the cache, encodes one text per missing digest, and appends the new counts in a single
atomic write. With a warm cache no text is shuffled or encoded.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from rinkhouse.llm.batches import sizes_to_offsets, chunk_texts
from rinkhouse.llm.columns import digest, evenly_spaced, text_or_empty
from rinkhouse.operators.joins import join_lookup
from rinkhouse.sources.folders import materialize
from rinkhouse.sources.tables import Table

CACHE_COLUMNS = {
    "tokenizer_digest": "string",
    "content_digest": "binary",
    "n_tokens": "bigint",
}

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_ENCODE_BATCH_BYTES = 1 << 16
_WHITESPACE_PROBE_TEXT = (
    " It's  12\tmiles,\r\n\n\x0bnaïve \u0301 <|endoftext|>\x0c(so-so) wording ! "
)


@dataclass(frozen=True)
class TokenizerFile:
    """A serialised tokenizer for the ``tokenizers`` or ``sentencepiece`` library.

    Counts match the library's output without special tokens (e.g. BOS, EOS), truncation or padding.
    ``wordwise`` means that the tokenizer drops whitespace and no token spans it. Texts that differ
    only in whitespace then share a cache entry, and each distinct word is encoded once per batch.
    """

    library: str
    definition: bytes
    wordwise: bool = False

    @classmethod
    def read(cls, path: str, wordwise: bool = False) -> "TokenizerFile":
        """Load a ``.json`` or ``.model`` file.

        Its contents are sent to the executors, so they do not need access to the path.
        """
        if (library := _LIBRARY_BY_EXTENSION.get(Path(path).suffix)) is None:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file.")
        tokenizer = cls(library, Path(path).read_bytes(), wordwise)
        if wordwise:
            text_tokens, *tokens_per_word = tokenizer.counter()(
                [_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split()]
            )
            if text_tokens != sum(tokens_per_word):
                raise ValueError(
                    f"{path} encodes white space, so it cannot count word by word."
                )
        return tokenizer

    @property
    def digest(self) -> str:
        """Cache key covering everything that affects token counts or content digests."""
        settings = f"{self.library} {version(self.library)} wordwise={self.wordwise}\n"
        return hashlib.sha256(settings.encode() + self.definition).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Normalise the text in ways that do not affect its token count."""
        return (
            evenly_spaced(text_or_empty(text)) if self.wordwise else text_or_empty(text)
        )

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Return a single-threaded function that maps texts to their token counts."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=self.definition)
            return lambda texts: list(map(len, model.encode(texts, num_threads=1)))

        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = Tokenizer.from_buffer(self.definition)
        model.no_truncation()
        model.no_padding()
        return lambda texts: list(
            map(len, model.encode_batch_fast(texts, add_special_tokens=False))
        )


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_bytes`` in UTF-8, ``n_tokens`` and ``cached``.

    ``cached`` is true if the count was already in the cache before this run. The cache is created
    if it does not exist and can be shared across tokenizers, but supports only one writer at a
    time. A null text has zero bytes and zero tokens. Rows with null or duplicate ids are each
    counted, and other columns are ignored.
    """
    spark = documents.sparkSession
    cache = Table(spark, cache_path, CACHE_COLUMNS)
    cached_counts = cache.read(missing_ok=True).filter(
        col("tokenizer_digest") == tokenizer.digest
    )
    hashed_docs = documents.select(
        col(id_col).alias("id"),
        text_or_empty(text_col).alias("text"),
        digest(tokenizer.normalised(col(text_col))).alias("content_digest"),
    )
    doc_metadata = hashed_docs.withColumn(
        "n_bytes", octet_length("text").cast("long")
    ).drop("text")
    doc_metadata = materialize(doc_metadata, "digests")

    distinct_digests = doc_metadata.select("content_digest").distinct()
    cache_misses = materialize(
        distinct_digests.join(cached_counts, "content_digest", "left_anti"),
        "cache-misses",
    )
    counts = cached_counts.withColumn("cached", lit(True))
    if not cache_misses.isEmpty():
        # Partial aggregation deduplicates texts before the shuffle. If there are few cache misses,
        # they are broadcast and filter the scan instead.
        texts = hashed_docs.groupBy("content_digest").agg(
            any_value("text").alias("text")
        )
        new_counts = texts.join(
            cache_misses, "content_digest", "left_semi"
        ).withColumns(
            {
                "tokenizer_digest": lit(tokenizer.digest),
                "n_tokens": _build_token_count_column(spark, tokenizer),
            }
        )
        counts = counts.unionByName(
            cache.append(new_counts).withColumn("cached", lit(False))
        )

    joined = join_lookup(
        doc_metadata, counts.drop("tokenizer_digest"), "content_digest"
    )
    return joined.select(col("id").alias(id_col), "n_bytes", "n_tokens", "cached")


def _build_token_count_column(spark: SparkSession, tokenizer: TokenizerFile) -> Column:
    """Build an expression that counts the tokens in the ``text`` column."""
    tokenizer_broadcast = spark.sparkContext.broadcast(vars(tokenizer))

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_tokenizer = TokenizerFile(**tokenizer_broadcast.value)
        counter = local_tokenizer.counter()
        count_batch = _count_by_word if local_tokenizer.wordwise else _count_by_text
        for texts in batches:
            yield pa.array(count_batch(counter, texts))

    return n_tokens(make_valid_utf8("text"))


def _count_by_text(
    counter: Callable[[list[str]], list[int]], texts: pa.Array
) -> np.ndarray:
    counts = []
    for chunk in chunk_texts(texts.cast(pa.large_binary()), _ENCODE_BATCH_BYTES):
        counts += counter([text.decode() for text in chunk])
    return np.array(counts, np.int64)


def _count_by_word(
    counter: Callable[[list[str]], list[int]], texts: pa.Array
) -> np.ndarray:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    token_offsets = sizes_to_offsets(
        _count_by_text(counter, dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
    )
    return np.diff(token_offsets[words.offsets.to_numpy()])
