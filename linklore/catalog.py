"""Catalog of named crawl queries and their reference SQL definitions, where available."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "jobs",
    "titles",
    "links",
    "leagues",
    "changes",
    "streaming",
    "graph",
    "sketches",
    "models",
    "operators",
    "sources",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module. Each takes ``(spark, data_dir)``."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = importlib.import_module(f"linklore.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def has_sql(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Approximate queries and trained models have none."""
    return name in _load_sql_files()


def get_sql_definition(name: str) -> str:
    """Return the reference DuckDB SQL for ``name``, written against views named after the crawl tables.

    Definitions live in ``.sql`` files next to the code. They favour clarity over performance, and the
    tests validate the Spark results against them. A definition may reference others by name; these are
    included as CTEs in dependency order.
    """
    statements = _load_sql_files()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        relations = re.findall(r'\b(?:FROM|JOIN)\s+"?(\w+)', statements[current])
        dependencies[current] = sorted(statements.keys() & relations)
        pending.extend(
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        )
    order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f'"{cte_name}" AS (\n{statements[cte_name]})' for cte_name in order
    )
    return f'WITH {ctes}\nSELECT * FROM "{name}"'


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in QUERY_PACKAGES
        for entry in files(f"linklore.{package}").iterdir()
        if entry.name.endswith(".sql")
    }
