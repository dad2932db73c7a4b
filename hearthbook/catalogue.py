"""Registry of the built-in bookkeeping queries and their DuckDB reference SQL."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages

from pyspark.sql import DataFrame

_PACKAGE = Path(__file__).parent
_AREAS = ("plans", "streaming")
_USES_PATTERN = re.compile(r"^-- uses:(.*)", re.MULTILINE)


@cache
def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    registry = {}
    module_names = (
        info.name
        for subpackage in _AREAS
        for info in walk_packages(
            [str(_PACKAGE / subpackage)], prefix=f"{__package__}.{subpackage}."
        )
    )
    for module in (
        import_module(name) for name in module_names if name.endswith(".queries")
    ):
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                registry[name] = member
    return registry


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every ``.sql`` file, keyed by file stem."""
    paths = (
        path for subpackage in _AREAS for path in (_PACKAGE / subpackage).rglob("*.sql")
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def sql(name: str) -> str:
    """Build a single DuckDB statement that runs the named query over the input tables.

    Each file declares its dependencies in a comment, ``-- uses: a, b``. They are prepended as
    common table expressions in topological order.
    """
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = (
            " ".join(_USES_PATTERN.findall(sql_files()[current]))
            .replace(",", " ")
            .split()
        )
        pending += [
            dependency for dependency in graph[current] if dependency not in graph
        ]
    cte_names = TopologicalSorter(graph).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql_files()[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
