"""Reference implementations of the plans in DuckDB SQL, used to verify their results in tests.

Each file contains one query, which can reference the lender's tables and other queries by file name.
"""

import re
from functools import cache
from importlib import resources


def build_statement(name: str) -> str:
    """Build the complete SQL statement for ``<name>.sql``, including its dependencies."""
    return prepend_ctes(f"select * from {name}")


def prepend_ctes(query: str) -> str:
    """Prepend the SQL files that a query depends on as common table expressions."""
    dependencies = dict.fromkeys(_find_dependencies(query))
    ctes = ",\n".join(
        f"{name} as materialized (\n{stated_results()[name]})" for name in dependencies
    )
    return f"with {ctes}\nselect * from ({query})" if dependencies else query


@cache
def stated_results() -> dict[str, str]:
    """Return the SQL text of every reference query, keyed by file name without the extension."""
    files = resources.files(__package__).iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files
        if file.name.endswith(".sql")
    }


def _find_dependencies(query: str) -> list[str]:
    referenced_names = (
        name
        for name in re.findall(r"\b(?:from|join) (\w+)", query)
        if name in stated_results()
    )
    return [
        dependency
        for name in referenced_names
        for dependency in (*_find_dependencies(stated_results()[name]), name)
    ]
