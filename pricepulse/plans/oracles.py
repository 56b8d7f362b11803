"""DuckDB SQL that states what some queries return, for independent checks.

Each query's SQL lives in ``pricepulse/plans/sql/<name>.sql`` beside the code;
the tables are expected as views named after them.  Files whose name starts
with ``_`` are shared CTE chains: a statement whose first line reads
``-- with: <fragment>`` continues that fragment's ``WITH`` list.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


WITH_MARK = "-- with: "


def _expand(text: str) -> str:
    first = text.splitlines()[0] if text else ""
    if first.startswith(WITH_MARK):
        fragment = (SQL_DIR / f"{first[len(WITH_MARK):].strip()}.sql").read_text()
        return fragment + text
    return text


def oracle_queries() -> dict[str, str]:
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
