"""Loader for the DuckDB reference queries: ``.sql`` files next to the jobs that define their expected output.

The queries are written for clarity and run on one machine; the tests compare each job against its query.
A first line of the form ``-- uses: a, b`` declares other queries that the file reads as tables.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def statement(name: str, *extra_folders: Path) -> str:
    """Return the query in ``<name>.sql`` with its transitive dependencies inlined as CTEs."""
    sql_files = {
        path.stem: path
        for folder in (_PACKAGE, *extra_folders)
        for path in folder.rglob("*.sql")
    }
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.+)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_with_dependencies(dependency)
        sql_by_name.setdefault(query_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
