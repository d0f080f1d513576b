"""Reference DuckDB SQL that the tests use to verify query results.

Each package keeps the SQL for its queries in its ``sql`` directory. A file may start with ``-- uses:`` followed by
the names of other SQL files, which are included as CTEs. The SQL folds case and accents with
``lower(strip_accents(...))``, which matches the library's collation on ordinary accented text.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_names() -> list[str]:
    return sorted(_SQL_FILES)


def expected_sql(name: str) -> str:
    """Load the named SQL file and its dependencies as a single statement over the input tables."""
    return prepend_dependencies(_SQL_FILES[name].read_text())


def prepend_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in _find_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _find_dependencies(sql: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in names.split(", "):
            cte_sql = _SQL_FILES[name].read_text()
            dependencies |= _find_dependencies(cte_sql) | {name: cte_sql}
    return dependencies
