"""Expected results for each query, implemented independently in DuckDB SQL over the feeds.

Each ``sql/<area>/<name>.sql`` file defines one relation and may reference the others by name.
The SQL favours readability over performance; the tests compare Spark job output against it.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the SQL definition of every relation, keyed by name."""
    files = sorted(Path(__file__).with_name("sql").glob("*/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_statement(name: str) -> str:
    """Build a standalone SQL statement for a relation, depending only on the feeds."""
    return with_ctes(f"SELECT * FROM {name}")


def with_ctes(query: str) -> str:
    """Prepend the relations that a ``SELECT`` references as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in definitions() and name not in ctes:
                collect_dependencies(definitions()[name])
                ctes[name] = definitions()[name]

    collect_dependencies(query)
    clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {clauses}\n{query}" if ctes else query
