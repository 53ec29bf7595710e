"""ISO 8601 date and time parsing, including formats that Spark's built-in cast does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    length,
    lit,
    lpad,
    make_date,
    regexp_replace,
    regexp_substr,
    rpad,
    split,
    substring,
    timestamp_add,
    weekofyear,
    when,
)

from rinkhouse.functions.binding import let

_DATE_PATTERN = r"(\d{4})(-?)(?:(\d\d)\2(\d\d)|(\d{3})|W(\d\d)\2([1-7]))"
_TIME_PATTERN = r"(\d\d)(?::?([0-5]\d)(?::?([0-5]\d))?)?(?:[.,](\d{1,12})\d*)?"
_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_8601_PATTERN = rf"^{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN})?(?:{_OFFSET_PATTERN})?\z"
_FIELD_GROUPS = {
    "year": "$1",
    "month": "$3",
    "day": "$4",
    "ordinal": "$5",
    "week": "$6",
    "weekday": "$7",
    "clock": "$8$9$10",
    "fraction": "0.$11",
}
_NATIVE_FORMAT_PATTERN = r"^\d{4}-\d\d-\d\d(?:T(?!24)\d\d:\d\d:\d\d)?\z"
_SECONDS_PER_DAY = 86_400


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``, dropping any UTC offset; null if invalid.

    Accepts calendar, ordinal and week dates, with or without separators. The time may have hour,
    minute or second precision, with an optional fraction after a period or comma. A missing time
    defaults to midnight.
    """

    def parse(value: Column) -> Column:
        fast_path = when(
            value.rlike(_NATIVE_FORMAT_PATTERN), value.try_cast("timestamp_ntz")
        )
        return fast_path.when(value.isNotNull(), _parse_from_fields(value))

    return let(text, parse)


def _parse_from_fields(text: Column) -> Column:
    def build_timestamp(values: Column) -> Column:
        fields = {name: values[index] for index, name in enumerate(_FIELD_GROUPS)}
        return timestamp_add(
            "MICROSECOND", _parse_time_micros(fields), _parse_date(fields)
        )

    pattern = lit(_ISO_8601_PATTERN)
    fields_csv = regexp_replace(
        regexp_substr(text, pattern), pattern, ",".join(_FIELD_GROUPS.values())
    )
    # Avoid str_to_map: its first use stalls each JVM for several seconds.
    return let(split(fields_csv, ","), build_timestamp)


def _parse_date(fields: dict[str, Column]) -> Column:
    year, month, day, ordinal, week, weekday = (
        lpad(fields[name], 4, "0").cast("int")
        for name in ("year", "month", "day", "ordinal", "week", "weekday")
    )
    # ISO week 1 is the week containing January 4.
    january_4 = make_date(year, lit(1), lit(4))
    ordinal_date = date_add(january_4, ordinal - 4)
    week_date = date_add(january_4, 7 * week + weekday - 8 - F.weekday(january_4))
    return (
        when(month > 0, concat_ws("-", fields["year"], month, day).try_cast("date"))
        .when(F.year(ordinal_date) == year, ordinal_date)
        .when(weekofyear(week_date) == week, week_date)
        .cast("timestamp_ntz")
    )


def _parse_time_micros(fields: dict[str, Column]) -> Column:
    """Return microseconds since midnight, or null for times after 24:00."""
    digits = rpad(fields["clock"], 6, "0")
    hour, minute, second = (
        substring(digits, start, 2).cast("int") for start in (1, 3, 5)
    )
    last_unit_seconds = F.pow(60, 3 - length(fields["clock"]) / 2).cast("int")
    fraction = fields["fraction"].cast("decimal(12,12)")
    seconds = hour * 3600 + minute * 60 + second + fraction * last_unit_seconds
    return when(seconds <= _SECONDS_PER_DAY, (seconds * 1_000_000).cast("bigint"))
