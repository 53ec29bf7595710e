"""Column expressions and DataFrame transformations shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    explode_outer,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring,
    trim,
    unhex,
)

from rinkhouse.operators.joins import join_lookup, unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5

# Matches any whitespace except a single space, which is the common case and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_or_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(column, lit(""))


def extract_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def evenly_spaced(text: Column) -> Column:
    """Collapse runs of ASCII whitespace to single spaces and trim the text."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def is_in_fold(id_col: str, fold: int) -> Column:
    """Return whether the id string's CRC-32 modulo `NUM_FOLDS` is ``fold``; false for a null id."""
    return (crc32(col(id_col).cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def make_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names.

    The struct is evaluated once per row: unlike a projection, a generator is not inlined into
    downstream filters and projections.
    """
    temp_col = unique_column_name("fields", df)
    struct_df = df.select("*", explode_outer(array(struct_expr)).alias(temp_col))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def join_salted_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    salt_by: Column,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``lookup_df``, adding the matching row as the struct ``output_col`` (null if none).

    ``lookup_df`` must be unique on its ``key`` column. Hot keys are salted by ``salt_by``. Passing
    ``key_counts`` (``key, count``) avoids an extra scan to detect them.
    """
    join_key_col = unique_column_name("key", df)
    value_struct = struct(*(column for column in lookup_df.columns if column != "key"))
    return join_lookup(
        df.withColumn(join_key_col, key),
        lookup_df.select(
            col("key").alias(join_key_col), value_struct.alias(output_col)
        ),
        join_key_col,
        "left",
        key_counts=(
            None
            if key_counts is None
            else key_counts.withColumnRenamed("key", join_key_col)
        ),
        salt_by=[salt_by],
    ).drop(join_key_col)
