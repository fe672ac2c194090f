"""Reference SQL that states what some jobs return, for checking them.

Each ``<name>.sql`` file beside the plan and streaming modules is a query over
the tables ``registry_lines``, ``site_codes`` and ``cohort_export`` (as views),
written in the DuckDB dialect and in a different style from the Spark plans
(windows and ``bool_and`` for the cohort, bit-mask subset enumeration for
mining).  A ``{other}`` placeholder stands for the text of ``other.sql`` as a
subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_FOLDERS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")
_PLACEHOLDER = re.compile(r"\{([a-z][a-z_0-9]*)\}")


@cache
def load_sql(name: str) -> str:
    """The query ``name`` with every ``{other}`` replaced by that query's text."""
    path = next(p for p in (f / f"{name}.sql" for f in _FOLDERS) if p.exists())
    text = path.read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _PLACEHOLDER.sub(lambda m: load_sql(m.group(1)), body).strip()


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for f in _FOLDERS for p in f.glob("*.sql"))
