"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named like the landed tables.

Each ``sql/<name>.sql`` file computes the same rows as the job of that name, and may build on another
one's rows, written ``{{name}}``;
the tests run both and compare them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
INCLUDED = re.compile(r"{{(\w+)}}")


def reference_sql(name: str, columns: tuple[str, ...] = ("*",)) -> str:
    """The SQL of a job, for these of its columns only if given."""
    text = INCLUDED.sub(lambda other: f"(\n{reference_sql(other[1])}\n)", (SQL_DIR / f"{name}.sql").read_text())
    return text if columns == ("*",) else f"SELECT {', '.join(columns)} FROM (\n{text}\n)"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
