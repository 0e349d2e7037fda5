"""Reference SQL for some queries, written for DuckDB over the input tables registered as views.

Each statement lives in a `.sql` file beside the code of the query it restates and is
named after that query. The statements exist to test the Spark jobs against an
independent formulation of what they compute.

A statement may build on another one: `{{silver_rebuild}}` stands for the rows of that
statement, `{{gold_daily of merged}}` for those that it gives with the rows of `merged` in place
of the stored Silver, and `{{silver_merge from files}}` with those of `files` as landing lines.
"""

from __future__ import annotations

import re
from importlib import resources

_PART = re.compile(r"\{\{(\w+)(?: (of|from) (\w+))?\}\}")
_REPLACED = {"of": "silver_history", "from": "bronze_lines"}


def statements() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every `.sql` file in the package."""
    raw: dict[str, str] = {}
    root = resources.files("skytally")
    for sub in ("operators", "sources", "plans", "streaming"):
        for item in sorted(root.joinpath(sub).iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                raw[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")

    def filled(sql: str) -> str:
        return _PART.sub(lambda part: _nested(filled(raw[part[1]]), part[2], part[3]), sql)

    return {name: filled(sql) for name, sql in raw.items()}


def _nested(sql: str, how: str | None, rows: str | None) -> str:
    if how is None:
        return f"(\n{sql}\n)"
    return f"(WITH {_REPLACED[how]} AS (SELECT * FROM {rows}) SELECT * FROM (\n{sql}\n))"
