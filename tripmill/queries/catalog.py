"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripmill.queries import (
    bronze,
    demand,
    estimates,
    gold,
    landing,
    layers,
    models,
    network,
    quality,
    revenue,
    silver,
    steps,
    streams,
    zones,
)

_MODULES = (
    layers,
    landing,
    bronze,
    zones,
    silver,
    gold,
    quality,
    revenue,
    demand,
    streams,
    estimates,
    network,
    models,
    steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
