"""DuckDB SQL reference implementations used to test the predefined queries.

``NAME.sql`` implements the query of that name over views named after the tables. It may reference
any statement in ``parts`` as a CTE, using that file's name.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def list_query_names() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(_load_statements(_FOLDER))


def build_statement(name: str) -> str:
    """Return the SQL for a named query, including the CTEs it depends on."""
    return prepend_ctes(_load_statements(_FOLDER)[name])


def prepend_ctes(query: str) -> str:
    """Prepend the CTEs that a SELECT statement depends on, in dependency order."""
    available_ctes = _load_statements(_FOLDER / "parts")
    required_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in available_ctes and name not in required_ctes:
                resolve_dependencies(available_ctes[name])
                required_ctes[name] = f"{name} AS (\n{available_ctes[name]})"

    resolve_dependencies(query)
    return (
        f"WITH {', '.join(required_ctes.values())}\nSELECT * FROM (\n{query})"
        if required_ctes
        else query
    )


def _load_statements(directory) -> dict[str, str]:
    sql_files = (file for file in directory.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
