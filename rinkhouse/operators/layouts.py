"""Infer table layouts from JSON and shred the JSON into typed columns.

The root and the elements of every array, at any depth, each map to a table. Every scalar reachable
from there through objects alone maps to a column. Schema evolution is additive: a column keeps its
name and type, and later values that do not fit the type are stored as text in the ``rescued`` map.

Dynamic keys, as in an object keyed by player, are data rather than field names and get no columns.
`find_unmapped_values` lists their values by path instead, so no scalar is lost.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    create_map,
    desc,
    isnotnull,
    isnull,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_arrays,
    posexplode,
    size,
    struct,
    substring,
    transform,
    when,
)

from rinkhouse.functions.iso8601 import parse_timestamp_ntz
from rinkhouse.functions.json import JsonPath
from rinkhouse.operators.profile import count_values
from rinkhouse.operators.rows import select_evaluated_once, union_all
from rinkhouse.operators.shred import flatten
from rinkhouse.sources.folders import materialize
from rinkhouse.sources.tables import create_local_df

WIDE_OBJECT = 200
"""In objects with more distinct keys than this, rare keys are treated as dynamic keys."""
MAX_PLACED_PATHS = 2000
"""Maximum number of paths mapped to tables and columns. The most frequent paths take priority."""

Steps = tuple[str | None, ...]
"""A JSON path as a tuple of object keys, where None stands for an array element."""


@dataclass
class TableLayout:
    """The schema of a table with one row per JSON value at ``steps``."""

    name: str
    steps: Steps
    columns: dict[Steps, tuple[str, str]] = field(default_factory=dict)
    """Each column's name and type, keyed by its path relative to the row's JSON value."""

    @property
    def indexes(self) -> list[str]:
        """The columns that hold a row's index in each enclosing array, outermost first."""
        return [f"index_{depth + 1}" for depth in range(self.steps.count(None))]

    @property
    def parent(self) -> Steps:
        """The path of the parent table, whose rows contain this table's arrays."""
        return _split_at_last_array(self.steps[:-1])[0]

    @property
    def array_column(self) -> str:
        return f"_array_{self.name}"


def infer_layouts(
    rows: DataFrame,
    root: JsonPath,
    key: str,
    existing_layouts: Iterable[TableLayout] = (),
) -> tuple[list[TableLayout], bool]:
    """Return ``existing_layouts`` extended with new paths, and whether every path is mapped."""
    layouts = {
        existing.steps: TableLayout(
            existing.name, existing.steps, dict(existing.columns)
        )
        for existing in existing_layouts
    }
    path_counts = _count_top_paths(rows, root, key)
    dynamic_keys = _find_dynamic_keys(path_counts)
    mapped_paths = {
        table.steps + column_path
        for table in layouts.values()
        for column_path in ((), *table.columns)
    }
    new_paths = [steps for steps in path_counts if steps not in mapped_paths]
    static_paths = [
        path
        for path in new_paths
        if not any(path[: n + 1] in dynamic_keys for n in range(len(path)))
    ]
    selected_paths = (
        mapped_paths.union(static_paths[: max(MAX_PLACED_PATHS - len(mapped_paths), 0)])
        & path_counts.keys()
    )
    for steps, type_counts in sorted(
        ((steps, path_counts[steps]) for steps in selected_paths), key=_naming_priority
    ):
        table_path, column_path = _split_at_last_array(steps)
        if table_path not in layouts:
            used_names = [layout.name for layout in layouts.values()]
            layouts[table_path] = TableLayout(
                _unique_snake_case_name(
                    table_path, "elements" if table_path else "root", used_names
                ),
                table_path,
            )
        layout = layouts[table_path]
        if column_path not in layout.columns and (
            data_type := _infer_column_type(type_counts)
        ):
            used_names = [
                key,
                *layout.indexes,
                "rescued",
                *dict(layout.columns.values()),
            ]
            layout.columns[column_path] = (
                _unique_snake_case_name(column_path, "value", used_names),
                data_type,
            )
    return (
        list(layouts.values()),
        len(selected_paths) == len(path_counts) <= MAX_PLACED_PATHS,
    )


def find_unmapped_values(
    rows: DataFrame, root: JsonPath, key: str, layouts: Iterable[TableLayout]
) -> DataFrame:
    """Return each unmapped scalar with its ``key``, ``steps``, array ``indexes`` and JSON ``value``.

    Each pass explodes one nesting level of the arrays and objects materialized by the previous pass.
    """
    column_paths = [
        (layout.steps + column_path,)
        for layout in layouts
        for column_path in layout.columns
    ]
    mapped_paths = broadcast(
        create_local_df(rows.sparkSession, column_paths, {"steps": "array<string>"})
    )
    value = JsonPath("value")
    is_element = isnull("member")
    is_container = isnotnull(value.length()) | isnotnull(value.keys())
    elements = transform(value.elements(), lambda item: struct(lit(None), item))
    entries_type = "array<struct<member: string, child: variant>>"
    children = coalesce(
        elements.cast(entries_type), map_entries(value.members()).cast(entries_type)
    )
    indexes = array_compact(array_append("indexes", when(is_element, col("place"))))
    root_columns = (
        array().cast("array<string>"),
        array().cast("array<int>"),
        root.read("variant"),
    )
    levels = [rows.select(key, *root_columns).toDF(key, "steps", "indexes", "value")]
    while not (containers := levels[-1].filter(is_container)).isEmpty():
        exploded = containers.select("*", posexplode(children).alias("place", "pair"))
        next_level = exploded.select("*", "pair.*").select(
            key, array_append("steps", col("member")), indexes, "child"
        )
        levels.append(materialize(next_level.toDF(*containers.columns), "json-level"))
    scalars = union_all(levels).filter(~is_container & value.is_filled())
    return scalars.join(mapped_paths, "steps", "left_anti").withColumn(
        "value", value.text()
    )


def explode_layout_elements(
    parents: DataFrame, key: str, layout: TableLayout
) -> tuple[DataFrame, JsonPath]:
    """Explode the layout's array column, produced by `shred_by_layout`, into one row per element."""
    *parent_indexes, index_column = layout.indexes
    exploded, element = flatten(
        parents, JsonPath(layout.array_column), [key, *parent_indexes]
    )
    return exploded.withColumnRenamed("element_index", index_column), element


def shred_by_layout(
    rows: DataFrame,
    value: JsonPath,
    key: str,
    layout: TableLayout,
    children: Collection[TableLayout] = (),
) -> DataFrame:
    """Shred one JSON value per row into ``key``, indexes, typed columns and ``rescued``.

    One array column per layout in ``children`` is appended for `explode_layout_elements`.
    """
    key_columns = [key, *layout.indexes]
    child_arrays = [
        value.at(child.steps[len(layout.steps) : -1])
        .read("variant")
        .alias(child.array_column)
        for child in children
    ]
    raw_strings, field_by_path = _extract_path_strings(value, list(layout.columns))
    typed_columns, rescued_values = {}, {}
    for steps, (name, data_type) in layout.columns.items():
        text = col(f"_texts.{field_by_path[steps]}")
        typed_columns[name] = _cast_losslessly(text, data_type)
        if data_type != "string":
            rescued_values[name] = when(isnull(name), text)
    typed_df = select_evaluated_once(
        rows, *key_columns, raw_strings.alias("_texts"), *child_arrays
    ).withColumns(typed_columns)
    rescued = _build_non_null_map(rescued_values).alias("rescued")
    return typed_df.select(
        *key_columns,
        *typed_columns,
        rescued,
        *(child.array_column for child in children),
    )


def _split_at_last_array(steps: Steps) -> tuple[Steps, Steps]:
    """Split a path into the steps through its last array element and the remaining keys."""
    depth = max(
        (index + 1 for index, step in enumerate(steps) if step is None), default=0
    )
    return steps[:depth], steps[depth:]


def _extract_path_strings(
    value: JsonPath, paths: list[Steps]
) -> tuple[Column, dict[Steps, str]]:
    """Return a struct of the string value at every path, and a mapping from path to struct field.

    A single cast extracts nearly all paths. Keys may differ only in case or contain any character,
    so a second cast renames the fields by position.
    """
    # A path that holds both scalars and objects cannot have both types in one struct.
    parents = {path[:length] for path in paths for length in range(len(path))} | {()}
    field_by_path = {
        path: f"p{index}" for index, path in enumerate(paths) if path in parents
    }
    standalone_columns = [
        value.at(path).read("string").alias(name)
        for path, name in field_by_path.items()
    ]

    def build_schemas(prefix: Steps, field_path: str) -> tuple[str, str]:
        if prefix not in parents:
            field_by_path[prefix] = field_path
            return "string", "string"
        descendants = (
            path for path in paths if path[: len(prefix)] == prefix and path != prefix
        )
        named_fields, positional_fields = [], []
        for index, key in enumerate(
            dict.fromkeys(path[len(prefix)] for path in descendants)
        ):
            named_schema, positional_schema = build_schemas(
                (*prefix, key), f"{field_path}.f{index}"
            )
            named_fields.append(f"`{key.replace('`', '``')}`:{named_schema}")
            positional_fields.append(f"f{index}:{positional_schema}")
        return (
            f"struct<{','.join(named_fields)}>",
            f"struct<{','.join(positional_fields)}>",
        )

    named_schema, positional_schema = build_schemas((), "members")
    return (
        struct(
            value.read(named_schema).cast(positional_schema).alias("members"),
            *standalone_columns,
        ),
        field_by_path,
    )


def _cast_losslessly(text: Column, data_type: str) -> Column:
    """Cast text, returning null rather than truncate a fraction or time or read a number as boolean."""
    if data_type == "boolean":
        return when(text.isin("true", "false"), text == "true")
    if data_type == "date":
        return when(
            _infer_string_type(text) == "DATE", parse_timestamp_ntz(text).cast("date")
        )
    if data_type == "timestamp_ntz":
        return parse_timestamp_ntz(text)
    return text.try_cast(data_type)


def _build_non_null_map(values: dict[str, Column]) -> Column:
    """Build a map of the non-null values, short-circuiting to an empty map if all are null."""
    empty_map = create_map().cast("map<string,string>")
    if not values:
        return empty_map
    full_map = map_from_arrays(lit(list(values)), array(*values.values()))
    non_null_map = map_filter(full_map, lambda _, value: value.isNotNull())
    return when(coalesce(*values.values()).isNull(), empty_map).otherwise(non_null_map)


def _count_top_paths(rows: DataFrame, root: JsonPath, key: str) -> dict[Steps, Counter]:
    """Count the values at each path by inferred column type.

    Returns up to `MAX_PLACED_PATHS` + 1 paths so that callers can detect overflow. Paths are sorted
    by descending document count, so a path never precedes its ancestors.
    """
    column_type = when(col("kind").startswith("DECIMAL"), "double").otherwise(
        lower("kind")
    )
    value_counts = count_values(rows, root, key, _infer_string_type).withColumn(
        "kind", column_type
    )
    top_paths = (
        value_counts.groupingSets([["steps", "kind"], ["steps"]], "steps", "kind")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count_distinct(key).alias("documents"),
        )
        .groupBy("steps")
        .agg(
            collect_list(struct("kind", "occurrences")),
            F.max("documents").alias("documents"),
        )
        .orderBy(desc("documents"), size("steps"), "steps")
        .take(MAX_PLACED_PATHS + 1)
    )
    return {
        tuple(steps): Counter({k: n for k, n in type_counts if k})
        for steps, type_counts, _ in top_paths
    }


def _find_dynamic_keys(path_counts: dict[Steps, Counter]) -> set[Steps]:
    """Find keys of wide objects that occur once, or less than half as often as their parent."""
    child_counts = Counter(steps[:-1] for steps in path_counts if steps)
    return {
        steps
        for steps, type_counts in path_counts.items()
        if steps and child_counts[steps[:-1]] > WIDE_OBJECT
        if type_counts.total() < max(2, path_counts[steps[:-1]].total() / 2)
    }


def _naming_priority(path: tuple[Steps, Counter]) -> tuple:
    """Return the sort key for name collisions: shallowest, then most frequent, then lowercase."""
    steps, type_counts = path
    return (
        len(steps),
        -type_counts.total(),
        "".join(filter(None, steps)).swapcase(),
        repr(steps),
    )


def _infer_string_type(text: Column) -> Column:
    """Return DATE or TIMESTAMP_NTZ if the text parses as one, otherwise STRING."""
    is_temporal = (substring(text, 5, 1) == "-") & parse_timestamp_ntz(text).isNotNull()
    temporal_type = when(F.length(text) == len("YYYY-MM-DD"), "DATE").otherwise(
        "TIMESTAMP_NTZ"
    )
    return when(is_temporal, temporal_type).otherwise("STRING")


def _infer_column_type(type_counts: Counter) -> str | None:
    """Return the widest type seen in the most frequent type family, or None if no scalar was seen."""
    type_families = (
        ["string"],
        ["double", "bigint"],
        ["timestamp_ntz", "date"],
        ["boolean"],
    )
    dominant_family = max(
        type_families,
        key=lambda family: sum(type_counts[data_type] for data_type in family),
    )
    return next(
        (data_type for data_type in dominant_family if type_counts[data_type]), None
    )


def _unique_snake_case_name(
    steps: Steps, fallback: str, used_names: Collection[str]
) -> str:
    """Convert a path to a snake_case name, adding a numeric suffix on collision."""
    words = re.findall(
        r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+", " ".join(filter(None, steps))
    )
    base_name = "_".join(words).lower() or fallback
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(name for name in candidates if name not in used_names)
