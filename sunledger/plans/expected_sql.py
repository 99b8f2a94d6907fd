"""SQL statements (DuckDB dialect) of what some jobs return.

Each `sql/<job>.sql` file computes the result of the job of the same name over
the input tables registered as views under their names (`pv_pages`, ...). The
statements share common table expressions kept in `sql/_<part>.sql` files and
referenced as `{{part}}`. They are written independently of the Spark jobs
(different regular expression engine, a recursive walk instead of pointer
doubling) so that agreement between the two is evidence for both.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(text: str, parts: dict[str, str]) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda m: parts[m.group(1)], text)


def statements() -> dict[str, str]:
    """Job name to a self-contained SQL statement."""
    parts = {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}
    return {
        p.stem: _expand(p.read_text().strip(), parts)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if not p.stem.startswith("_")
    }
