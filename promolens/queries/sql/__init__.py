"""Reference implementations of the exact queries in plain DuckDB SQL.

The statements favour the simplest formulation, such as processing purchases one at a time in a
recursive query, and the tests check the Spark results against them. Each file may reference the
input tables and the results of other files by name.
"""

import re
from importlib import resources

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _read_sql_files() -> dict[str, str]:
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file.read_text() for file in files}


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_read_sql_files())


def resolve_dependencies(name: str) -> dict[str, str]:
    """Return a statement and its transitive dependencies in topological order."""
    statements, resolved = _read_sql_files(), {}

    def visit(statement_name: str) -> None:
        for table in _TABLE_NAME_PATTERN.findall(statements[statement_name]):
            if table in statements and table not in resolved:
                visit(table)
        resolved[statement_name] = statements[statement_name]

    visit(name)
    return resolved


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
