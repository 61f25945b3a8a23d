"""Query discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "triplets",
    "loading",
    "questions",
    "evidence",
    "identity",
    "network",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``queries`` functions that take ``(spark, folder, ...)``, keyed by name."""
    modules = [
        importlib.import_module(f"claimgraph.plans.{name}.queries")
        for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
