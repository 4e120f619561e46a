"""End-to-end jobs: one function per report or table.

Some jobs have a DuckDB statement beside them (``<name>.sql``) that states
the same result in plain SQL over the landed tables; the test suite compares
each job with it.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The DuckDB statement stating the result of job ``name``.

    ``{other_job}`` in a statement stands for that job's own statement.
    """
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda job: f"(\n{reference_sql(job[1])}\n)", text)
