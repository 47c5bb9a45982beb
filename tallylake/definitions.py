"""Reference SQL definitions of the tables and queries, run in DuckDB against the input tables.

Each lives in the ``sql`` directory next to the code it describes. They are not designed to scale
and no job runs them: they are independent implementations that the tests compare results against.
A first line of ``-- uses: a, b`` declares a file's dependencies on other definitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, KeysView
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definition_names() -> KeysView[str]:
    """Return the names of all SQL definitions."""
    return _load_sql_definitions().keys()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = (
        f"{dep} AS (\n{_load_sql_definitions()[dep]})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH RECURSIVE " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> Iterator[str]:
    if uses_match := re.match(r"-- uses: (.+)", _load_sql_definitions()[name]):
        for dep in uses_match[1].split(", "):
            yield from _resolve_dependencies(dep)
    yield name
