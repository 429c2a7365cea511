"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

Each file contains one query over the fleet's tables and is named for what it computes. A
``-- uses: a, b`` line includes other files' queries as CTEs. Tests compare job output against
these queries.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained statement with the named query and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})"
        for cte_name, query in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    query = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ordered_queries: dict[str, str] = {}
    for line in _USES_PATTERN.findall(query):
        for dependency in line.split(", "):
            ordered_queries |= _load_with_dependencies(dependency)
    return ordered_queries | {name: query}
