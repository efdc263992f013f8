"""Discover the named queries and load their equivalent SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans import batch, live, models, outputs, prices, reports, stages, system

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files(__package__) / "sql"


def named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (system, batch, live, reports, prices, models, outputs, stages)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Map query names to DuckDB statements that return the same rows from the input tables."""
    return {
        name: with_shared_views(sql)
        for name, sql in _read_statements(_SQL_FOLDER).items()
    }


def with_shared_views(statement: str) -> str:
    """Prepend CTEs for the views in `sql/shared` that the statement depends on."""
    views = _read_statements(_SQL_FOLDER / "shared")
    ctes = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in views and name not in ctes:
                resolve_dependencies(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    resolve_dependencies(statement)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def _read_statements(folder) -> dict[str, str]:
    paths = sorted(
        (path for path in folder.iterdir() if path.name.endswith(".sql")),
        key=lambda path: path.name,
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }
