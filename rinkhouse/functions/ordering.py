"""Sort key expressions that allow ``min``, ``max`` and ``<`` to replace a full sort."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def nulls_last_key(*columns: str) -> Column:
    """Build a struct sort key equivalent to ``ORDER BY columns ASC NULLS LAST``.

    Column names are preserved as field names, so ``max(nulls_last_key("a", "b")).b`` is the ``b``
    of the last row.
    """
    fields = (f"isnull(`{name}`) AS `{name}_is_null`, `{name}`" for name in columns)
    return expr(f"struct({', '.join(fields)})")


def descending_timestamp_key(column: str) -> Column:
    """Build a sort key that orders a ``timestamp_ntz`` column from latest to earliest."""
    return expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' - `{column}`")
