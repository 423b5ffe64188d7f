"""Straightforward DuckDB reference SQL defining the expected results of some corpus queries."""

from importlib.resources import files


def build_sql(query_name: str) -> str:
    """Load the reference SQL for a function in ``queries``. It expects views named after the tables."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
