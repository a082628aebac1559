"""Discover queries and their reference SQL by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from lullwatch import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for package in _list_query_packages()
        for name, function in inspect.getmembers(
            import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load self-contained DuckDB SQL for each query with a matching `.sql` file.

    Each `{{name}}` placeholder is recursively expanded into a subquery from `name.sql`.
    """
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _list_query_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }

    def render_sql(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_sql(match[1])})",
            templates[name],
        )

    return {name: render_sql(name) for name in discover_queries() if name in templates}


def _list_query_packages() -> list[str]:
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return [module.name for module in modules if module.ispkg]
