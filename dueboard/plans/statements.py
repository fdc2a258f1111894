"""Loader for the DuckDB reference statements in ``sql`` that define expected query results."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\$\{([\w/]+)\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def load_statement(name: str) -> str:
    """Load a statement with includes expanded. It expects a view named after each input table."""
    return expand_includes(_SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
