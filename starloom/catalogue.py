"""Catalogue of the built-in queries over a registry directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "modelling",
    "warehouse",
    "quality",
    "cleansing",
    "upkeep",
    "analytics",
    "spatial",
    "learning",
    "streaming",
)


def available_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"starloom.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_queries() -> str:
    """Render a Markdown page listing each package's queries and their docstrings."""
    lines = ["# Queries"]
    for module, queries in groupby(
        available_queries().values(), lambda query: query.__module__
    ):
        package = import_module(module.removesuffix(".queries"))
        lines += ["", f"## {package.__name__}", "", inspect.getdoc(package), ""]
        lines += [f"- `{query.__name__}`: {inspect.getdoc(query)}" for query in queries]
    return "\n".join(lines)
