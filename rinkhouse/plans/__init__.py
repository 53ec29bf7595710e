"""Every job and report under its name, as a function of a session and a data folder.

The folder holds tables as ``NAME.parquet`` or is a warehouse that the loads wrote. A plan never
changes it: one that writes does so to a working copy in scratch space.

Beside each module, ``*_sql`` states the same results in DuckDB's SQL, for the tests to compare.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.plans import analytics, curated_views, loads, quality, raw_views, streams

Plan = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Plan]:
    """All plans by name."""
    return {
        name: plan
        for module in (loads, quality, analytics, streams, raw_views, curated_views)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
