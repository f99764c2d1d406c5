"""Discovery of the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ticktrail import queries


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every :mod:`ticktrail.queries` subpackage, keyed by name."""
    registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.ispkg:
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            registry |= {
                name: function
                for name, function in functions
                if function.__module__ == module.name and not name.startswith("_")
            }
    return registry
