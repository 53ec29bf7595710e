"""Profiling of the list feeds before they are merged."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_json,
    when,
)

from rinkhouse.functions.json import JsonPath, json_type
from rinkhouse.loads.snapshots import Feed, parse_responses, parse_valid_pages
from rinkhouse.operators.rows import union_all
from rinkhouse.operators.shred import flatten, shred


def explode_raw_elements(responses: DataFrame, feed: Feed) -> DataFrame:
    """Explode valid pages into one row per element with its index, JSON type, id and JSON text."""
    pages = parse_valid_pages(responses)
    elements, element = flatten(
        pages, JsonPath("elements"), ["response_id", "retrieve_dtm"]
    )
    return elements.withColumn("spark_type", element.spark_type()).select(
        "response_id",
        "element_index",
        "retrieve_dtm",
        concat(lit("["), "element_index", lit("]")).alias("path"),
        json_type(col("spark_type")).alias("json_type"),
        feed.fields[0].read(element),
        element.text().alias("element_json"),
    )


def summarize_key_issues(responses_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count invalid responses and null, duplicate and conflicting ids per feed and retrieval."""
    retrieval_keys = ["feed", "retrieve_dtm"]
    has_id = isnotnull("id")
    occurrences = col("copies")
    return (
        union_all(
            _extract_keyed_elements(responses, feed)
            for feed, responses in responses_by_feed.items()
        )
        .groupBy(*retrieval_keys, "id")
        .agg(
            count_if(coalesce("element_index", lit(0)) == 0).alias("responses"),
            count_if(isnull("element_count")).alias("unusable_responses"),
            count("element_index").alias("copies"),
            (F.min("content") < F.max("content")).alias("differ"),
        )
        .groupBy(retrieval_keys)
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("unusable_responses").alias("unusable_responses"),
            F.sum(occurrences).alias("elements"),
            F.sum(when(has_id, 0).otherwise(occurrences)).alias("null_ids"),
            count("id").alias("distinct_ids"),
            count_if(has_id & (occurrences > 1)).alias("repeated_ids"),
            count_if(has_id & col("differ")).alias("conflicting_ids"),
        )
    )


def _extract_keyed_elements(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return each element's id and content, with at least one row per response.

    Typed fields are serialized to a string so that all feeds share one schema.
    """
    passthrough_columns = ["retrieve_dtm", "element_count"]
    elements = shred(
        parse_responses(responses),
        JsonPath("elements"),
        feed.fields,
        passthrough_columns,
        outer=True,
    )
    content = to_json(
        array(*(col(field.column).cast("string") for field in feed.fields))
    )
    return elements.select(
        lit(feed.name).alias("feed"),
        *passthrough_columns,
        "element_index",
        col(feed.key).alias("id"),
        content.alias("content"),
    )
