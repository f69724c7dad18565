"""Queries that compute a result from the raw sources, called as ``query(spark, folder, settings)``.

Each reads only the sources, years and columns it needs. Queries that run a stage or a stream write
to their own scratch directory; use ``MartRun`` or the command line to persist the outputs.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name: this package's public functions with a ``spark`` parameter."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }
