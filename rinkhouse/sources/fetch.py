"""Fetch one document per key, with batching and retries."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace

from rinkhouse.operators.rows import numbered, union_all
from rinkhouse.sources.folders import new_scratch_path
from rinkhouse.sources.transports import HTTP_OK, Transport

MAX_BATCHES_PER_CHEAP_RUN = 16
MIN_CHEAP_BATCH_SIZE = 10_000


def get_batch_size(
    transport: Transport, num_requests: int, min_size: int = MIN_CHEAP_BATCH_SIZE
) -> int:
    """Return the number of requests one job sends before its responses are saved.

    If requests are cheap to repeat, the batch size scales with the run to limit the job count.
    """
    return transport.requests_per_job or max(
        min_size, math.ceil(num_requests / MAX_BATCHES_PER_CHEAP_RUN)
    )


def build_requests(
    df: DataFrame, key: str, url_template: str, attempt: int
) -> DataFrame:
    """Add ``attempt`` and ``url`` columns, substituting the key's value for ``{key}`` in the URL."""
    placeholder = f"{{{key}}}"
    if placeholder not in url_template:
        raise ValueError(f"The URL template {url_template!r} has no {placeholder}.")
    url = replace(lit(url_template), lit(placeholder), col(key).cast("string"))
    return df.withColumns({"url": url, "attempt": lit(attempt)})


def fetch_with_retries(
    keys_df: DataFrame,
    key: str,
    url_template: str,
    transport: Transport,
    max_attempts: int = 3,
) -> DataFrame:
    """Request each key until it returns HTTP 200 or runs out of attempts; return its last response.

    Failed requests are returned as ordinary rows. Each attempt sends the pending keys in batches
    in ascending key order, which spaces out a key's retries. Each batch's raw responses are saved
    before the next is sent, so a lost task repeats only its part of one batch.
    """
    if max_attempts < 1:
        raise ValueError("There must be at least one attempt.")
    is_success = col("http_status").eqNullSafe(HTTP_OK)
    spark = keys_df.sparkSession
    success_dfs = []
    pending_df = keys_df
    for attempt in range(1, max_attempts + 1):
        num_pending = pending_df.count()
        if success_dfs and not num_pending:
            break
        scratch_path = new_scratch_path(spark, "replies")
        for batch_index, batch_df in enumerate(
            _portions(pending_df.select(key), num_pending, transport)
        ):
            batch_responses_df = transport.send(
                build_requests(batch_df, key, url_template, attempt)
            )
            batch_responses_df.write.parquet(f"{scratch_path}/{batch_index}")
        responses_df = spark.read.schema(batch_responses_df.schema).parquet(
            scratch_path, recursiveFileLookup=True
        )
        success_dfs.append(responses_df.filter(is_success))
        pending_df = responses_df.filter(~is_success)
    return union_all([pending_df, *success_dfs])


def _portions(
    keys_df: DataFrame, num_keys: int, transport: Transport
) -> Iterator[DataFrame]:
    batch_size = get_batch_size(transport, num_keys)
    if num_keys <= batch_size:
        yield keys_df
        return
    indexed_df = numbered(keys_df, keys_df.columns[0], "_place")
    for offset in range(0, num_keys, batch_size):
        yield indexed_df.filter(
            col("_place").between(offset, offset + batch_size - 1)
        ).drop("_place")
