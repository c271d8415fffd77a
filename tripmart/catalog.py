"""Query registry used by the CLI to look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("jobs", "plans", "sources", "quality", "analytics", "learning", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each ``queries`` module by name; all take (spark, folder)."""
    modules = [import_module(f"tripmart.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
