"""Directory operations on Hadoop-compatible file systems, and shared scratch storage."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "RINKHOUSE_LOCAL_SCRATCH"

SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.block.row.count.limit": 256,
}
"""Parquet write options for rows that contain full documents.

By default a reader decodes 4,096 rows per batch regardless of their size, but a batch never spans
row groups. Small row groups therefore bound writer and reader memory under any session config.
"""


class Folder:
    """A directory on a Hadoop file system. Supports listing, creating and moving, but not deleting."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system that Spark resolves it to."""
        return self._files.makeQualified(self._location).toUri().toString()

    def move_to(self, path: str) -> None:
        """Rename the directory to ``path``, which must not exist. Atomic where supported."""
        target = self._hadoop_path(path)
        if self._files.exists(target) or not self._files.rename(self._location, target):
            raise OSError(f"Could not move {self.path} to {path}.")

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._location, name))

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the direct children that match the glob pattern."""
        statuses = self._files.globStatus(self._hadoop_path(self._location, pattern))
        return sorted(status.getPath().getName() for status in statuses or ())


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path nobody has used yet, in the shared folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave that unset. It then uses the folder that
    ``$RINKHOUSE_LOCAL_SCRATCH`` names, or else one inside its SQL warehouse.
    """
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    The result is computed once, survives executor loss, and has a known size for join planning.

    Variant columns are wrapped in an array and written with `SMALL_ROW_GROUP_OPTIONS`. Spark would
    shred a bare variant into one column per path, which takes many times its size to read back.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    variant_columns = [name for name, data_type in df.dtypes if data_type == "variant"]
    if not variant_columns:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    wrapped_df = df.withColumns({name: array(name) for name in variant_columns})
    wrapped_df.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(path)
    stored_df = spark.read.schema(wrapped_df.schema).parquet(path)
    return stored_df.withColumns({name: col(name)[0] for name in variant_columns})


def _get_scratch_root(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach."
        )
    local_dir = os.environ.get(LOCAL_SCRATCH_ENV_VAR)
    return local_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/rinkhouse-scratch"
