"""Small synthetic corpora, plus the edge-case rows and columns that every operator must handle."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from rinkhouse.sources.tables import create_local_df
from tests.support import in_order

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Zoë ÉCRIT\u00a0ici \U0001f3d2 nul\x00byte\x1f tab\tend\n\nlast line\n",
    "x" * 70_000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate random text that shares no word 5-gram with text from another seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def create_corpus_df(
    spark: SparkSession, rows: Iterable[str | tuple | None]
) -> DataFrame:
    """Create a corpus from ``(doc_id, text, source)`` tuples, or from texts with their index as ID."""
    records = [
        row if isinstance(row, tuple) else (n, row, "web") for n, row in enumerate(rows)
    ]
    return create_local_df(spark, records, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add unhashable map columns whose names collide with output and temporary columns."""
    default_names = (
        "key",
        "count",
        "document",
        "_key",
        "_fields",
        "_salt",
        "_hot_key",
        "dotted.name",
    )
    return df.withColumns(
        dict.fromkeys((*names, *default_names), create_map(lit(1), lit(2)))
    )


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    expected = connection.sql(sql)
    expected_types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert in_order(result.collect()) == in_order(expected.fetchall())


def split_ascii_words(text: str | None) -> list[bytes]:
    """Lowercase A-Z and split the text on ASCII whitespace."""
    return (text or "").encode().lower().split()
