"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package has a ``sql`` directory next to its code. Each file defines one result as simply as
possible, without optimizing for scale, and the tests compare the Spark job's output against it. A file
declares its dependencies in a ``-- uses:`` line.
"""

from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    lines = [
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in _load_sql_statements()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    graph = {
        name: [dependency.strip() for line in lines for dependency in line.split(",")]
    }
    for dependency in graph[name]:
        graph.update(_build_dependency_graph(dependency))
    return graph


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition; samples, sketches and most ML models cannot be expressed in SQL."""
    return name in _load_sql_statements()


def build_sql_definition(name: str) -> str:
    """Return one self-contained statement that computes ``name`` from views of the raw tables."""
    cte_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
