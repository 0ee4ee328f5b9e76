"""DuckDB SQL reference implementations of the reports, used to cross-check the Spark code.

Each ``sql/<name>.sql`` file next to the jobs contains one SELECT. It can reference input tables and
other SQL files by name. ``$WHITE_SPACE`` is a placeholder for the characters to trim.
"""

import re
from pathlib import Path

from tallymill.functions.text import WHITE_SPACE

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_WHITE_SPACE_SQL = (
    "(" + " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE) + ")"
)


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def build_query(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _collect_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}".replace(
        "$WHITE_SPACE", _WHITE_SPACE_SQL
    )


def _collect_ctes(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text("utf-8")
    ctes: dict[str, str] = {}
    for dependency in filter(has_statement, re.findall(r"(?:FROM|JOIN) (\w+)", sql)):
        ctes |= _collect_ctes(dependency)
    return ctes | {name: sql}
