"""Independent DuckDB SQL reference implementations of the queries, used by the tests to validate Spark results.

Each statement is stored in the ``sql`` directory next to the query's code. They favour clarity and correctness
over scalability. A ``{{name}}`` placeholder inlines another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named statement and expand its placeholders into one self-contained query over the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
