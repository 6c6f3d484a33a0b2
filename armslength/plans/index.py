"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from armslength.plans import (
    diagnostics,
    layers,
    models,
    portfolio,
    preparation,
    quality,
    recovery,
    reports,
    robustness,
    running,
    segments,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    preparation,
    layers,
    reports,
    quality,
    diagnostics,
    segments,
    recovery,
    portfolio,
    running,
    robustness,
    models,
    streams,
    steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
