"""Reference DuckDB queries that define the plans' expected output, written for clarity rather than scale.

Statements reference input tables by name. A ``${name}`` placeholder expands to the contents of ``name.sql``.
"""

import re
from importlib import resources


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: statement(match[1]), template)
