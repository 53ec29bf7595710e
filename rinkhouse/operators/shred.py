"""Parse JSON text and shred its arrays into typed rows, without shuffles or Python UDFs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import getitem
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    posexplode_outer,
    raise_error,
    struct,
    transform,
    try_parse_json,
    when,
)

from rinkhouse.functions.binding import let
from rinkhouse.functions.json import (
    TIME_TYPES,
    INTEGER_DECIMAL_TYPE,
    JsonPath,
    extract_long_exponent,
)
from rinkhouse.operators.rows import evaluate_once, select_evaluated_once
from rinkhouse.sources.folders import materialize

_END_OF_TEXT_SENTINEL = "end of text 5f0c2a71"

_Node = TypeVar("_Node")


@dataclass(frozen=True)
class Field:
    """A mapping from a dot-separated JSON path to a typed output column."""

    column: str
    path: str
    data_type: str = "bigint"

    @property
    def keys(self) -> list[str]:
        return self.path.split(".")

    def read(self, parent: JsonPath, strict: bool = False) -> Column:
        """Extract and cast the field. A failed cast yields null or, if ``strict``, fails the job."""
        raw = parent.at(self.keys)
        value = raw.cast(self.data_type)
        if strict:
            error_prefix = lit(f"Cannot read {self.column} as {self.data_type} from ")
            cast_error = raise_error(concat(error_prefix, raw.text()))
            value = coalesce(value, when(raw.is_filled(), cast_error))
        return value.alias(self.column)


def parse_json_column(rows: DataFrame, text_column: str) -> tuple[DataFrame, JsonPath]:
    """Parse a JSON text column once; return the DataFrame and a `JsonPath` to the root value.

    Text that is null, truncated, or has duplicate keys or trailing content is *unreadable*: every
    path in it evaluates to null. The output of `store_parsed` is not parsed again.
    """
    parsed_col = f"_parsed_{text_column}"
    exponent_col = f"_exponent_{text_column}"
    if exponent_col in rows.columns:
        return rows, JsonPath(parsed_col, source=exponent_col)[0]
    # Spark stops parsing after the first value. To detect trailing content, wrap the text in an
    # array: the sentinel is the second element only if nothing else follows that value.
    wrapped = concat(lit("["), text_column, lit(f',"{_END_OF_TEXT_SENTINEL}"]'))
    is_valid = JsonPath(parsed_col)[1].cast("string") == _END_OF_TEXT_SENTINEL
    df = rows.withColumn(parsed_col, evaluate_once(try_parse_json(wrapped)))
    return (
        df.withColumn(parsed_col, when(is_valid, col(parsed_col))),
        JsonPath(parsed_col, source=text_column)[0],
    )


def store_parsed(rows: DataFrame, text_column: str) -> DataFrame:
    """Materialize parsed JSON in place of the text, for reuse by `parse_json_column` across jobs."""
    parsed_df, _ = parse_json_column(rows, text_column)
    parsed_df = parsed_df.withColumn(
        f"_exponent_{text_column}", extract_long_exponent(text_column)
    )
    return materialize(parsed_df.drop(text_column), "parsed")


def flatten(
    rows: DataFrame, array: JsonPath, keep: Sequence[Column | str] = ()
) -> tuple[DataFrame, JsonPath]:
    """Explode an array; return rows with a zero-based ``element_index`` and the element's path."""
    exploded = posexplode(array.elements()).alias("element_index", "_element")
    return rows.select(*keep, exploded), JsonPath("_element")


def shred(
    rows: DataFrame,
    array: JsonPath,
    fields: Sequence[Field],
    keep: Sequence[Column | str] = (),
    strict: bool = False,
    outer: bool = False,
) -> DataFrame:
    """Explode an array into rows of the parent's ``keep`` columns and the typed ``fields``.

    Null elements produce rows too, and ``keep`` is evaluated once per parent. Parents without
    elements are dropped unless ``outer`` is set, in which case the output includes
    ``element_index`` and each such parent produces one row with a null index.
    """
    # Casting the whole array once is about twice as fast as extracting each path from each element,
    # but it cannot distinguish a failed cast from a missing value.
    cast_types = _cast_types_by_path(fields)
    element_array = array.elements() if strict else _cast_elements(array, cast_types)
    parents_df = select_evaluated_once(rows, *keep, element_array.alias("_elements"))
    passthrough_cols = parents_df.columns[:-1]
    explode = posexplode_outer if outer else posexplode
    elements_df = parents_df.select(
        *passthrough_cols, explode("_elements").alias("element_index", "_element")
    )
    if outer:
        passthrough_cols.append("element_index")
    if strict:
        field_cols = [field.read(JsonPath("_element"), strict) for field in fields]
    else:
        field_cols = [
            _finalize_field(field, cast_types[field.path]) for field in fields
        ]
    return elements_df.select(*passthrough_cols, *field_cols).toDF(
        *passthrough_cols, *(field.column for field in fields)
    )


def nest_by_path(
    leaves: dict[str, _Node], build_node: Callable[[dict[str, _Node]], _Node]
) -> _Node:
    """Nest leaves by their dotted paths; ``build_node`` combines an object's members into a node."""
    subtrees: dict[str, dict[str, _Node]] = {}
    for path, leaf in leaves.items():
        key, _, subpath = path.partition(".")
        subtrees.setdefault(key, {})[subpath] = leaf
    return build_node(
        {
            key: tree[""] if "" in tree else nest_by_path(tree, build_node)
            for key, tree in subtrees.items()
        }
    )


def as_struct(members: dict[str, Column]) -> Column:
    return struct(*(member.alias(key) for key, member in members.items()))


def _cast_types_by_path(fields: Sequence[Field]) -> dict[str, str]:
    """Map each path to its bulk cast type, using variant where Spark's native cast is unsuitable."""
    type_overrides = {"bigint": INTEGER_DECIMAL_TYPE} | dict.fromkeys(
        TIME_TYPES, "variant"
    )
    cast_types = {}
    for field in fields:
        cast_type = type_overrides.get(field.data_type, field.data_type)
        cast_types[field.path] = (
            cast_type
            if cast_types.get(field.path, cast_type) == cast_type
            else "variant"
        )
    return cast_types


@cache
def _finalize_field(field: Field, read_as: str) -> Column:
    """Convert a bulk-cast field to its final type. Cached because time casts are slow to build."""
    value = col(f"_element.{field.path}")
    if read_as == "variant":
        return JsonPath(value).cast(field.data_type)
    return value if read_as == field.data_type else value.try_cast(field.data_type)


def _cast_elements(array: JsonPath, cast_types: dict[str, str]) -> Column:
    """Cast the array's elements to structs with the given field types.

    For the rare array that could make the bulk cast fail, fall back to rounding each number.
    """

    def read_array(leaf_types: dict[str, str]) -> Column:
        return array.read(f"array<{nest_by_path(leaf_types, _struct_type_ddl)}>")

    integer_paths = [
        path
        for path, data_type in cast_types.items()
        if data_type == INTEGER_DECIMAL_TYPE
    ]
    if not integer_paths:
        return read_array(cast_types)

    def round_integer_fields(element: Column) -> Column:
        leaves = {
            path: reduce(getitem, path.split("."), element) for path in cast_types
        }
        rounded = transform(
            F.array(*map(leaves.get, integer_paths)),
            lambda raw: JsonPath(raw).rounded(),
        )

        def rebuild_struct(values: Column) -> Column:
            return nest_by_path(
                leaves | {path: values[n] for n, path in enumerate(integer_paths)},
                as_struct,
            )

        return let(rounded, rebuild_struct)

    fallback = transform(
        read_array(cast_types | dict.fromkeys(integer_paths, "variant")),
        round_integer_fields,
    )
    return when(array.needs_careful_rounding(), fallback).otherwise(
        read_array(cast_types)
    )


def _struct_type_ddl(members: dict[str, str]) -> str:
    return f"struct<{','.join(f'`{key}`:{member}' for key, member in members.items())}>"
