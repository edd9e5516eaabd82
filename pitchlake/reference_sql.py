"""Reference SQL for checking queries against an independent engine.

Each checked query has a ``<name>.sql`` file next to its Spark code. A file
may read the five raw tables and any other model that has a file; this
module prepends those models as CTEs, in dependency order, so the result is
one self-contained statement over the raw tables.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent


@lru_cache(maxsize=1)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(PACKAGE_ROOT.rglob("*.sql"))}


def _body(name: str) -> str:
    return _strip(_files()[name].read_text())


def _strip(text: str) -> str:
    return re.sub(r"--[^\n]*", "", text).strip().rstrip(";")


def _dependencies(name: str, body: str | None = None) -> list[str]:
    body = _body(name) if body is None else body
    return [other for other in _files() if other != name and re.search(rf"\b{other}\b", body)]


def _ordered(name: str, seen: dict[str, None]) -> None:
    for dep in _dependencies(name):
        if dep not in seen:
            _ordered(dep, seen)
    seen.setdefault(name, None)


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return list(_files())


def _assemble(body: str, deps: list[str]) -> str:
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def reference_sql(name: str) -> str:
    """One statement computing query ``name`` from the raw tables."""
    order: dict[str, None] = {}
    _ordered(name, order)
    return _assemble(_body(name), [d for d in order if d != name])


def resolve(text: str) -> str:
    """One statement for SQL ``text`` that may read any model with reference SQL."""
    body = _strip(text)
    order: dict[str, None] = {}
    for dep in _dependencies("", body):
        _ordered(dep, order)
    return _assemble(body, list(order))
