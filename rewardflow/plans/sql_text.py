"""Reference SQL statements that state what each job returns, for checking the jobs.

Each job with a SQL statement keeps it as ``<job name>.sql`` in the ``sql`` folder beside its
code. A statement may use the input tables by name and other statements by their file name;
``statement(name)`` returns one self-contained SQL text with those others attached as CTEs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_PLANS = Path(__file__).resolve().parent
_SQL_DIRS = sorted(p for p in _PLANS.rglob("sql") if p.is_dir())


@lru_cache(maxsize=None)
def _bodies() -> dict[str, str]:
    out: dict[str, str] = {}
    for d in _SQL_DIRS:
        for f in sorted(d.glob("*.sql")):
            text = "\n".join(line for line in f.read_text().splitlines() if not line.lstrip().startswith("--"))
            out[f.stem] = text.strip().rstrip(";")
    return out


def names() -> list[str]:
    return sorted(_bodies())


def _deps(name: str, bodies: dict[str, str]) -> list[str]:
    body = bodies[name]
    return [n for n in bodies if n != name and re.search(rf"\b{re.escape(n)}\b", body)]


def statement(name: str) -> str:
    bodies = _bodies()
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n, bodies):
            if d not in order:
                visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{bodies[n]}\n)" for n in order[:-1]]
    return ("WITH " + ",\n".join(ctes) + "\n" if ctes else "") + bodies[name]
