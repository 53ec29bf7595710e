"""Profile the keys and paths of JSON with an unknown schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    parse_json,
    posexplode,
    posexplode_outer,
    reverse,
    sequence,
    size,
    transform,
    when,
)

from rinkhouse.functions.json import KEYS_ONLY_TYPE, JsonPath
from rinkhouse.operators.rows import union_all
from rinkhouse.sources.folders import materialize

StringClassifier = Callable[[Column], Column]

KEYS_PER_PASS = 4
"""Number of nested object levels expanded per pass, each optionally followed by an array level."""


def profile_key_positions(df: DataFrame, object_path: JsonPath) -> DataFrame:
    """Return each key's minimum and maximum zero-based index among its object's sorted keys.

    If the two indexes differ, the key follows an optional key. The result is sorted by these
    indexes to suggest a column order for a table.
    """
    return (
        df.select(posexplode(object_path.keys()).alias("index", "key"))
        .groupBy("key")
        .agg(F.min("index").alias("min_index"), F.max("index").alias("max_index"))
        .orderBy("min_index", desc("max_index"), "key")
    )


def count_values(
    df: DataFrame,
    root: JsonPath,
    per: str,
    classify_string: StringClassifier | None = None,
) -> DataFrame:
    """Count JSON values at every depth, grouped by the ``per`` column, ``steps`` and ``kind``.

    ``steps`` lists the keys on the path to a value, with null for an array element. ``kind`` is the
    value's `JsonPath.spark_type` or, for strings, the result of ``classify_string`` if given. Each
    pass expands several levels and only unexpanded containers carry over to the next, so a group
    may span several output rows.
    """
    values_df = df.filter(root.is_readable()).select(
        per,
        array().cast("array<string>").alias("steps"),
        root.read("variant").alias("value"),
        lit(1).alias("occurrences"),
    )
    pass_results = []
    while True:
        terminal_df = materialize(
            _count_terminal_values(values_df, per, classify_string), "json-values"
        )
        pass_results.append(_add_container_counts(terminal_df, per))
        unexpanded_df = terminal_df.filter(isnotnull("closed"))
        if unexpanded_df.isEmpty():
            return union_all(pass_results)
        values_df = unexpanded_df.select(
            per, "steps", parse_json("closed").alias("value"), "occurrences"
        )


def format_json_path(steps: Column | str) -> Column:
    """Format path steps as a string, such as ``$.plays[].details.xCoord``."""
    segments = transform(steps, lambda key: coalesce(concat(lit("."), key), lit("[]")))
    return concat(lit("$"), array_join(segments, ""))


def _count_terminal_values(
    df: DataFrame, per: str, classify_string: StringClassifier | None
) -> DataFrame:
    """Expand nested values up to the per-pass depth limit and count the terminal values.

    ``entered`` is the number of consecutive ancestors of a terminal value that were traversed via
    their first child. Attributing those ancestors to the value counts every container exactly once.
    """
    value = JsonPath("value")
    key_cols, is_first_cols = [], []
    for level, children in enumerate(
        [value.members(), value.elements()] * KEYS_PER_PASS
    ):
        pos_name = f"place_{level}"
        key_name = f"key_{level}"
        aliases = (pos_name, "child") if level % 2 else (pos_name, key_name, "child")
        exploded_df = df.select("*", posexplode_outer(children).alias(*aliases))
        df = exploded_df.withColumn("value", coalesce("child", "value")).drop("child")
        key_cols.append(
            (lit(None).cast("string") if level % 2 else col(key_name)).alias(key_name)
        )
        is_first_cols.append((col(pos_name) == 0).alias(f"is_first_{level}"))

    has_children = coalesce(value.length(), size(value.read(KEYS_ONLY_TYPE))) > 0
    unexpanded_json = when(has_children, col("value").cast("string")).alias("closed")
    kind = col("kind")
    if classify_string:
        kind = when(kind == "STRING", classify_string(col("text"))).otherwise(kind)
    terminal_df = (
        df.withColumn("kind", value.spark_type())
        .withColumn("text", when(col("kind") == "STRING", value.read("string")))
        .groupBy(
            per, "steps", *key_cols, *is_first_cols, kind.alias("kind"), unexpanded_json
        )
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    levels = (
        expr(f"struct(key_{n} AS key, is_first_{n} AS is_first)")
        for n in range(len(key_cols))
    )
    traversed_levels = F.filter(
        array(*levels), lambda level: level["is_first"].isNotNull()
    )
    is_first_flags = array_append(reverse("taken.is_first"), False)
    return terminal_df.withColumn("taken", traversed_levels).select(
        per,
        concat("steps", "taken.key").alias("steps"),
        (array_position(is_first_flags, False) - 1).cast("int").alias("entered"),
        when(isnull("closed"), col("kind")).alias("kind"),
        "closed",
        "occurrences",
    )


def _add_container_counts(terminal_df: DataFrame, per: str) -> DataFrame:
    """Return counts for the leaf values and the ancestor containers attributed to terminal values."""
    depth = size("steps") - col("up")
    container_kind = when(get("steps", depth).isNull(), "ARRAY").otherwise("OBJECT")
    kind = when(col("up") > 0, container_kind).otherwise(col("kind"))
    return (
        terminal_df.withColumn("up", explode(sequence(lit(0), "entered")))
        .select(
            per,
            F.slice("steps", 1, depth).alias("steps"),
            kind.alias("kind"),
            "occurrences",
        )
        .filter(isnotnull("kind"))
    )
