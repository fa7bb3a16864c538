"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallylake.queries import (
    audits,
    curated,
    estimates,
    insights,
    landing,
    layouts,
    loads,
    models,
    reports,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loads,
    curated,
    upkeep,
    reports,
    layouts,
    landing,
    audits,
    insights,
    streams,
    estimates,
    models,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
