"""Predicates and flags. Unlike ``dropna``, these null checks are pushed down to the Parquet scan."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def all_not_null(*columns: str) -> Column:
    """Return whether all of the columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def any_not_null(*columns: str) -> Column:
    """Return whether at least one of the columns is non-null."""
    return expr(" OR ".join(f"`{name}` IS NOT NULL" for name in columns))
