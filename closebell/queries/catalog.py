"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebell.queries import analytics, feeds, marts, models, streams, warehouse

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all functions in the query modules that take (spark, data_dir), keyed by name."""
    return {
        name: member
        for module in (feeds, warehouse, marts, analytics, models, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
