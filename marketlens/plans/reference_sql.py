"""Independent SQL statements of some analyses, one ``sql/<query>.sql`` file each.

They are written for DuckDB over views named after the raw tables and state
what the Spark plans of the same name compute, so the two can be compared. Those in
``sql/flat`` and ``sql/segments`` read the reporting rows or the segment table instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(over: str = "") -> dict[str, str]:
    """Query name -> SQL text, over the raw tables, or over the view ``flat`` or ``segments``."""
    return {p.stem: p.read_text() for p in sorted((SQL_DIR / over).glob("*.sql"))}
