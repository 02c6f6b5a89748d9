"""Registry of named queries and their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# The packages that have a ``queries`` module.
TOPICS = (
    "plans",
    "intake",
    "audits",
    "changes",
    "maintenance",
    "analytics",
    "streaming",
    "models",
)

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    modules = (import_module(f"freightdock.{topic}.queries") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Load the reference DuckDB SQL from each package's ``sql`` folder, keyed by query name.

    Only the tests run this SQL, to verify query results. A ``-- uses: a, b`` line in a file
    includes the named files as common table expressions (CTEs).
    """
    sql_by_name = {}
    for topic in TOPICS:
        folder = resources.files(f"freightdock.{topic}") / "sql"
        for file in folder.iterdir() if folder.is_dir() else ():
            sql_by_name[file.name.removesuffix(".sql")] = file.read_text(
                encoding="utf-8"
            )

    def resolve_deps(name: str) -> list[str]:
        direct_deps = [
            dep for line in _USES.findall(sql_by_name[name]) for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in (*resolve_deps(dep), dep)
            )
        )

    def build_sql(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS MATERIALIZED (\n{sql_by_name[dep]})"
            for dep in resolve_deps(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_sql(name) for name in named_queries() if name in sql_by_name}
