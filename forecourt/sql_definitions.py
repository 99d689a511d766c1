"""Reference SQL that defines each job's expected output, used to validate the Spark plans.

The ``.sql`` files use DuckDB's dialect and live in ``sql`` directories next to the plans. They
favour readability over performance. A file may select from others by declaring its dependencies
in a line such as ``-- uses: booking_master, stock_origin``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> frozenset[str]:
    """Return the names of all SQL definitions."""
    return frozenset(_load_definitions())


def build_standalone_sql(name: str) -> str:
    """Build a definition as one query over the source tables, inlining dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies in topological order, followed by ``name`` itself."""
    direct_deps = (
        ", ".join(_USES_PATTERN.findall(_load_definitions()[name]))
        .replace(",", " ")
        .split()
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }
