"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

Each ``NAME.sql`` states one query over the input tables registered as views.
A token ``{{frag}}`` inside it stands for the common table expressions kept
in ``frag.cte.sql``, which may themselves use tokens.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def names() -> list[str]:
    """Queries that have SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.endswith(".cte.sql"))


def load(name: str) -> str:
    """The complete SQL text of query ``name``; fragments may use fragments."""
    return expand(_read(f"{name}.sql"))


def expand(text: str) -> str:
    """``text`` with every ``{{frag}}`` token replaced by its fragment."""
    while True:
        expanded = re.sub(r"\{\{(\w+)\}\}",
                          lambda m: _read(f"{m.group(1)}.cte.sql").strip(), text)
        if expanded == text:
            return text
        text = expanded
