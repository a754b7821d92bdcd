"""DuckDB reference queries that the tests use to validate the built-in jobs."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *(resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


def has_sql(name: str) -> bool:
    return name in _load_statements()


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` as a single statement, with its ``-- uses:`` dependencies as CTEs."""
    ctes = (
        f"{dep} AS (\n{_load_statements()[dep]}\n)"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
