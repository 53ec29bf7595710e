"""Column expressions for rates and percentages."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, rounded half up to six decimals, times 100 (2/3 is 66.6667)."""
    ratio = try_divide(numerator.cast("decimal(38,0)"), denominator).cast(
        "decimal(26,6)"
    )
    return (ratio * 100).cast("double")
