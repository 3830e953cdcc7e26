"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import (
    deliveries,
    evaluation,
    features,
    preparation,
    privacy,
    readmissions,
    scoring,
    site_drops,
    streams,
    training,
)

_QUERY_MODULES = (
    deliveries,
    site_drops,
    privacy,
    readmissions,
    features,
    preparation,
    training,
    evaluation,
    scoring,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules by name, in pipeline stage order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
