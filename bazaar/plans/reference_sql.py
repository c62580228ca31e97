"""Reference SQL for the jobs, in plain DuckDB-dialect SQL over the raw feeds.

Each job with exactly stated output has a ``sql/<job>.sql`` file holding
its final query; ``sql/star_prelude.sql`` defines the silver tables and gold
views it reads, written independently of the Spark code (window
``row_number`` formulations and a recursive drop-by-drop fold where the
Spark jobs use closed-form aggregations). The raw feeds must be registered
as views under their feed names. The test suite runs both engines on the
same folder and compares the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "star_prelude.sql"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def compose(query: str) -> str:
    """Prefix a query with the silver and gold common table expressions."""
    prelude = _strip_comments((SQL_DIR / PRELUDE).read_text()).strip()
    body = query.strip()
    if body.upper().startswith("WITH "):
        return f"WITH RECURSIVE {prelude},\n{body[5:]}"
    return f"WITH RECURSIVE {prelude}\n{body}"


def reference_sql() -> dict[str, str]:
    """Job name -> complete SQL statement."""
    return {p.stem: compose(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql")) if p.name != PRELUDE}
