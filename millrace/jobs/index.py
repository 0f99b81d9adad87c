"""Discover the queries in all job packages and index them by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from millrace import jobs

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by ``<package>.<function>``, such as ``tips.dedup_sliding``."""
    packages = [
        entry.name for entry in pkgutil.iter_modules(jobs.__path__) if entry.ispkg
    ]
    return {
        f"{name}.{query.__name__}": query
        for name in packages
        for query in _discover_queries(name)
    }


def _discover_queries(package: str) -> list[Query]:
    module = import_module(f"{jobs.__name__}.{package}.queries")
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(function)["return"] is DataFrame
    ]
