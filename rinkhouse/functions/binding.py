"""Let bindings for reusing a computed value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it in each branch and for each element in a lambda.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]
