"""Typed value extraction from parsed JSON.

All jobs read JSON using the same rules:

* Keys are case-sensitive. A missing key, a JSON null and a key lookup on a non-object all
  return null.
* An integer may be quoted (``"0651"``), fractional (rounded half away from zero) or boolean.
* A date or timestamp is an ISO 8601 string. Its UTC offset is dropped, not applied, because the
  feeds provide wall-clock times.
* Any other value that does not match its target type is *uncastable* and is read as null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    is_variant_null,
    isnotnull,
    lit,
    lower,
    map_keys,
    regexp_extract,
    schema_of_variant,
    sort_array,
    substring_index,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

from rinkhouse.functions.iso8601 import parse_timestamp_ntz

# Casting a variant to an empty struct checks whether it is an object without decoding its content.
EMPTY_STRUCT_TYPE = "struct<>"
KEYS_ONLY_TYPE = f"map<string,{EMPTY_STRUCT_TYPE}>"

# Spark truncates when casting a variant directly to bigint, but rounds when casting to this type.
INTEGER_DECIMAL_TYPE = "decimal(38,0)"
TIME_TYPES = ("date", "timestamp_ntz")

_SIMPLE_KEY_PATTERN = re.compile(r"\w+")
_TRAILING_EXPONENT_PATTERN = r"[eE][+-]?\d+\s*\z"
# Matches an "e" followed by four digits, or a Unicode escape that could encode any part of that.
_LONG_EXPONENT_CANDIDATE_PATTERN = (
    r"[eE\\](?:[+-]?\p{Nd}{4}|[+-]?\p{Nd}*\\u(?!00[89a-fA-F])|u00[46]5)"
)


@dataclass(frozen=True, eq=False)
class JsonPath:
    """A path into a variant column, such as ``document["plays"][0]["details"]``.

    Indexing only extends the path; no data is copied until a value is read.
    """

    variant: Column | str
    path: str = "$"
    source: str | None = None
    """Name of the column holding the raw JSON text or its `extract_long_exponent` result."""

    def __getitem__(self, segment: str | int) -> JsonPath:
        if isinstance(segment, int):
            return JsonPath(self.variant, f"{self.path}[{segment}]", self.source)
        if _SIMPLE_KEY_PATTERN.fullmatch(segment):
            return JsonPath(self.variant, f"{self.path}.{segment}", self.source)
        # Spark's path syntax cannot express every key, so fall back to a map lookup.
        return JsonPath(try_element_at(self.members(), lit(segment)))

    def at(self, segments: Iterable[str | int]) -> JsonPath:
        """Return this path extended by a sequence of keys and array indices."""
        return reduce(JsonPath.__getitem__, segments, self)

    def read(self, spark_type: str) -> Column:
        """Extract the value using Spark's built-in lenient cast, which supports nested types."""
        if (self.path, spark_type) == ("$", "variant"):
            return col(self.variant) if isinstance(self.variant, str) else self.variant
        return try_variant_get(self.variant, self.path, spark_type)

    def cast(self, data_type: str) -> Column:
        """Cast the value to ``data_type`` using the rules in the module docstring."""
        if data_type == "bigint":
            return self.rounded().try_cast(data_type)
        if data_type in TIME_TYPES:
            text = when(self.spark_type() == "STRING", self.read("string"))
            return parse_timestamp_ntz(text).cast(data_type)
        return self.read(data_type)

    def rounded(self) -> Column:
        """Return the value rounded to `INTEGER_DECIMAL_TYPE`.

        Spark's decimal cast throws on a quoted number with a long exponent, so it is only applied
        to values whose magnitude as a double rules one out.
        """
        magnitude = F.abs(self.read("double"))
        rounds_to_zero = (magnitude < 0.1) & self.read("string").rlike(
            _TRAILING_EXPONENT_PATTERN
        )
        return when(rounds_to_zero, 0).when(
            magnitude < 1e19, self.read(INTEGER_DECIMAL_TYPE)
        )

    def needs_careful_rounding(self) -> Column:
        """Return whether a direct cast to `INTEGER_DECIMAL_TYPE` might fail under this path.

        False positives are possible; false negatives are not.
        """
        text = col(self.source) if self.source else self.read("string")
        return text.rlike(_LONG_EXPONENT_CANDIDATE_PATTERN)

    def is_readable(self) -> Column:
        """Return whether the enclosing document was well-formed JSON."""
        return isnotnull(self.variant)

    def is_filled(self) -> Column:
        """Return whether the value exists and is not JSON null."""
        value = self.read("variant")
        return value.isNotNull() & ~is_variant_null(value)

    def text(self) -> Column:
        """Serialize the value as a JSON string."""
        return to_json(self.read("variant"))

    def elements(self) -> Column:
        """Return the array's elements as variants, or null for a non-array."""
        return self.read("array<variant>")

    def length(self) -> Column:
        """Return the array's length, including null elements, or null for a non-array."""
        return array_size(self.read(f"array<{EMPTY_STRUCT_TYPE}>")).cast("bigint")

    def count(self) -> Column:
        """Return the array's length, or 0 for a non-array."""
        return coalesce(self.length(), lit(0))

    def members(self) -> Column:
        """Return the object's members as a map of variants, or null for a non-object."""
        return self.read("map<string,variant>")

    def keys(self) -> Column:
        """Return the object's keys sorted by code point, or null for a non-object."""
        return sort_array(map_keys(self.read(KEYS_ONLY_TYPE)))

    def spark_type(self) -> Column:
        """Return the value's Spark type name, such as BIGINT, DECIMAL(3,1), VOID or OBJECT."""
        return substring_index(schema_of_variant(self.read("variant")), "<", 1)


def extract_long_exponent(text: Column | str) -> Column:
    """Extract the JSON substring, if any, that triggers `JsonPath.needs_careful_rounding`."""
    return regexp_extract(text, _LONG_EXPONENT_CANDIDATE_PATTERN, 0)


def json_type(spark_type: Column) -> Column:
    """Map a `JsonPath.spark_type` to object, array, string, number, boolean or null."""
    return (
        when(spark_type.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), lower(spark_type))
        .when(spark_type == "VOID", "null")
        .when(spark_type.isNotNull(), "number")
    )
