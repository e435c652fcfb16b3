"""Plain-SQL statements of what some jobs compute, for cross-checking in DuckDB.

Each ``<query>.sql`` file states one job's result over the source tables
registered as views under their own names, for the configured nightly run.
A statement may use another as a subquery by writing ``{{<query>}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"\{\{(\w+)\}\}")


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text for every statement in this folder."""
    texts = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

    def expand(name: str) -> str:
        return _REF.sub(lambda m: "(" + expand(m.group(1)) + ")", texts[name])

    return {name: expand(name) for name in texts}
