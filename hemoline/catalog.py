"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("hemoline.plans", "hemoline.jobs", "hemoline.models", "hemoline.streaming")
_SUFFIX = "_query"


def discover_queries() -> dict[str, Query]:
    """Return all ``<name>_query(spark, data_dir)`` functions, keyed by name, in module order."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.endswith(_SUFFIX) and member.__module__ == module_info.name:
                    queries[name.removesuffix(_SUFFIX)] = member
    return queries


def writes_tables(query: Query) -> bool:
    """Return whether ``query`` accepts an ``output_dir`` for writing its own tables."""
    return "output_dir" in inspect.signature(query).parameters


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for ``query``, or None if it has no SQL equivalent."""
    name = query.__name__.removesuffix(_SUFFIX)
    path = Path(inspect.getfile(query)).parent / "sql" / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
