"""Reference SQL (DuckDB dialect) used to verify and document each query's expected result.

``sql/<query>.sql`` may reference the views in ``sql/shared/`` as if they were tables.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob("*.sql"))
    }


def _resolve_view_dependencies(sql: str, views: dict[str, str]) -> list[str]:
    """Return the shared views that ``sql`` transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN|UNPIVOT) (\w+)", sql)
        if name in views
    ]
    return list(
        dict.fromkeys(
            v
            for name in direct_deps
            for v in (*_resolve_view_dependencies(views[name], views), name)
        )
    )


def load_statements(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load the SQL statements in ``folder`` by name, prepending required shared views as CTEs."""
    views = _read_sql_files(SQL_FOLDER / "shared")
    statements = {}
    for name, sql in _read_sql_files(folder).items():
        ctes = ",\n".join(
            f"{view} AS (\n{views[view]})"
            for view in _resolve_view_dependencies(sql, views)
        )
        statements[name] = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return statements
