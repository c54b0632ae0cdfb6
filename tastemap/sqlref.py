"""Reference SQL that states what a query returns, for testing with DuckDB.

Each query with a plain relational definition has a ``<name>.sql`` file next
to the module that implements it. A file starts with a ``-- params:`` line of
defaults (``key=value`` pairs), uses ``$key`` for parameters and
``{{other}}`` to inline another reference query as a subquery. The SQL runs
over the tables registered as views under their own names.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _find(name: str) -> Path:
    hits = sorted(ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(f"no reference SQL named {name}")
    return hits[0]


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in ROOT.rglob("*.sql"))


def defaults(name: str) -> dict[str, str]:
    first = _find(name).read_text().splitlines()[0]
    if not first.startswith("-- params:"):
        return {}
    pairs = first[len("-- params:") :].split()
    return dict(p.split("=", 1) for p in pairs)


def render(name: str, **params) -> str:
    """The SQL of ``name`` with parameters (defaults, then ``params``) filled
    in and included queries inlined."""
    values = {}
    text = _find(name).read_text()

    merged = {**defaults(name), **{k: str(v) for k, v in params.items()}}

    def include(match):
        return "(" + render(match.group(1), **merged) + ")"

    values.update(merged)
    body = "\n".join(line for line in text.splitlines() if not line.startswith("-- params:"))
    body = _INCLUDE.sub(include, body)
    return Template(body).safe_substitute(values).strip().rstrip(";")
