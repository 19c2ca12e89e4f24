"""Registry for looking up query entry points by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dayshelf.queries import (
    analytics,
    bronze,
    cells,
    gold,
    inventory,
    models,
    quality,
    refresh,
    silver,
    streams,
)

_QUERY_MODULES = (
    refresh,
    bronze,
    silver,
    gold,
    cells,
    quality,
    inventory,
    analytics,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _QUERY_MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
