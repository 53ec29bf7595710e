"""Read response bodies that a downloader has written to the landing directory.

Each response is one file, ``LANDING_DIR/FEED/RETRIEVAL_TIME/RESPONSE_ID.json``, for example
``landing/games/2024-03-09T21_30_00/17.json``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
)

from rinkhouse.sources.tables import create_local_df

_LANDING_PATH_PATTERN = (
    r"/([^/]+)/(\d{4}-\d\d-\d\dT\d\d_\d\d_\d\d(?:\.\d+)?)/(-?\d+)\.json$"
)


def build_landing_path() -> Column:
    """Build the relative file path from the ``feed``, ``retrieve_dtm`` and ``response_id`` columns."""
    retrieved_at = translate(col("retrieve_dtm").cast("string"), " :", "T_")
    return format_string("%s/%s/%d.json", "feed", retrieved_at, "response_id")


def read_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row of ``feed, response_id, body, retrieve_dtm, path`` per ``.json`` file.

    Empty files have a null body, and fields that cannot be parsed from the path are null. Files
    with other extensions, such as partial downloads, are ignored.
    """
    files_df = spark.read.load(
        landing_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    non_empty_df = files_df.select(
        _normalize_uri("_metadata.file_path"), col("content").cast("string")
    )
    # Spark lists empty files but does not scan them.
    path_rows = [(path,) for path in files_df.inputFiles() if path.endswith(".json")]
    paths_df = create_local_df(spark, path_rows, {"path": "string"}).select(
        _normalize_uri("path")
    )
    empty_files_df = paths_df.join(non_empty_df.select("path"), "path", "left_anti")
    feed, retrieved_at, response_id = (
        regexp_extract("path", _LANDING_PATH_PATTERN, n) for n in (1, 2, 3)
    )
    return non_empty_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        nullif(feed, lit("")).alias("feed"),
        response_id.try_cast("bigint").alias("response_id"),
        col("content").alias("body"),
        translate(retrieved_at, "_", ":")
        .try_cast("timestamp_ntz")
        .alias("retrieve_dtm"),
        "path",
    )


def _normalize_uri(uri_column: str) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since a URI without a host can use either form."""
    return regexp_replace(uri_column, "^([^/]*:)///", "$1/").alias("path")
