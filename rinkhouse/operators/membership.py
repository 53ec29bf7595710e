"""Evaluate SQL's ``NOT IN`` as a column, for subqueries of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, lit, when

from rinkhouse.operators.joins import join_lookup


def with_not_in(
    df: DataFrame, key: str, lookup: DataFrame, output_column: str
) -> DataFrame:
    """Add a column with the three-valued result of ``key NOT IN (SELECT key FROM lookup)``.

    Spark's null-aware anti join always broadcasts the subquery. This uses a regular equi-join plus
    two scalar subqueries, so ``lookup`` can be as large as ``df``. Keys in ``lookup`` must be
    distinct. Both inputs are read more than once; materialize them first if they are expensive.
    """
    is_empty = lookup.agg(count("*") == 0).scalar()
    contains_null = lookup.agg(count("*") > count(key)).scalar()
    result = (
        when(is_empty, True)
        .when(isnotnull("_entry"), False)
        .when(isnotnull(key) & ~contains_null, True)
    )
    joined = join_lookup(df, lookup.select(key, lit(True).alias("_entry")), key, "left")
    return joined.select(*df.columns, result.alias(output_column))
