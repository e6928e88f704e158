"""Reference SQL definitions of the queries, in DuckDB's dialect, used to validate the Spark plans.

Each file in `sql/` is a single SELECT over the stored tables. It can reference other files as
tables by declaring them as dependencies in a `-- uses: name, name` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def names() -> set[str]:
    """Return the names of all SQL definitions, including those used only as dependencies."""
    return {
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """Return a definition as a self-contained SQL statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _load_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_steps(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    steps: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            steps |= _load_sql_steps(dependency)
    return steps | {name: sql}
