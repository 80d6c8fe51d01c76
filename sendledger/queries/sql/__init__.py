"""Reference implementations of the queries in DuckDB SQL, one file per query.

Tests use these statements to compute expected results. They are deliberately naive, with
whole-table windows and all-pairs joins, and share no logic with the Spark code. A ``{{name}}``
placeholder expands to the statement in ``name.sql``.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand_references(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_references(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
