"""Helpers for game clocks and audit timestamps."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring, try_add, try_multiply, when

PERIOD_SECONDS = 1200
REGULATION_PERIODS = 3
_CLOCK_PATTERN = r"^[0-9]{2}:[0-5][0-9]\z"


def parse_clock_seconds(clock: Column) -> Column:
    """Convert an MM:SS string to seconds; null for any other format."""
    minutes = substring(clock, 1, 2).try_cast("bigint")
    seconds = substring(clock, 4, 2).try_cast("bigint")
    return when(clock.rlike(_CLOCK_PATTERN), minutes * 60 + seconds)


def elapsed_seconds(period: Column, clock: Column) -> Column:
    """Return seconds played since the opening faceoff; null without a period or a valid clock."""
    period_end = try_multiply(period, lit(PERIOD_SECONDS))
    return try_add(period_end, parse_clock_seconds(clock) - PERIOD_SECONDS)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal, casting from a string to avoid time zone conversion."""
    return lit(timestamp.isoformat() if timestamp else None).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for use as a load timestamp.

    The value is captured once, so it stays the same when a query plan is re-executed.
    """
    return datetime.now(timezone.utc).replace(tzinfo=None)
