"""What the queries return, stated a second time in plain SQL for DuckDB.

Each file in ``sql/`` is one statement over an export's tables. It may also select from another
file by that file's name, as if it were a view.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


def build_statement(name: str) -> str:
    """The named statement, made self-contained with the statements that it selects from."""
    texts = _read_sql_files()
    steps = [
        f"{step} AS (\n{texts[step]})"
        for step in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return name in _read_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    sources = filter(
        has_statement, re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_sql_files()[name])
    )
    return [
        *(step for source in sources for step in _resolve_dependencies(source)),
        name,
    ]


@cache
def _read_sql_files() -> dict[str, str]:
    folder = resources.files(__package__) / "sql"
    return {f.name.removesuffix(".sql"): f.read_text("utf-8") for f in folder.iterdir()}
