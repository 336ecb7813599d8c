"""Reference SQL for jobs whose result SQL can state, used to test the Spark jobs.

Each ``<job>.sql`` file is written for DuckDB over the standard tables
registered as views under their names.  A ``-- needs: a, b`` line names other
jobs whose SQL is inlined as common table expressions.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(__file__)


def _raw(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _needs(text: str) -> list[str]:
    m = re.search(r"^-- needs:(.*)$", text, re.M)
    return [n.strip() for n in m.group(1).split(",") if n.strip()] if m else []


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


def load_sql(name: str) -> str:
    """SQL for ``name`` with every job it needs inlined as a CTE (dependencies first)."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _needs(_raw(n)):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _raw(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_raw(d).strip().rstrip(';')}\n)" for d in deps)
    if re.match(r"^\s*(--[^\n]*\n\s*)*WITH\b", body, re.I):
        body = re.sub(r"^(\s*(?:--[^\n]*\n\s*)*)WITH\b", lambda m: m.group(1) + "WITH " + ctes + ",", body, count=1, flags=re.I)
        return body
    return "WITH " + ctes + "\n" + body
