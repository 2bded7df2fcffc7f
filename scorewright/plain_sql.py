"""Reference SQL for the exact queries, used to validate the Spark plans against DuckDB.

Each statement is stored in ``<name>.sql`` next to the code it describes and references the input tables
by name. An ``{other}`` placeholder in a statement refers to the result of ``other.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_subqueries(sql: str) -> str:
    """Replace every ``{name}`` placeholder in ``sql`` with that statement, as a subquery."""
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"({load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with all placeholders expanded."""
    return expand_subqueries(_find_sql_files()[name].read_text(encoding="utf-8"))
