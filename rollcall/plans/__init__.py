"""Whole jobs: each takes ``(spark, base_dir)`` and reads the raw tables under ``base_dir``.

Beside some jobs lies a ``<name>.sql`` file: an independent statement of what
the job returns, written in portable SQL over the raw tables as views. The
tests run it in DuckDB and compare. :func:`reference_sql` resolves the
``{other_name}`` placeholders those files use to embed one another.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_PLACEHOLDER = re.compile(r"\{([a-z_][a-z0-9_]*)\}")


def reference_sql(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` in this folder, placeholders expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), body)


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
