"""SQL statements of expected results, stored beside the jobs as ``<name>.sql`` files.

Each states, in DuckDB's dialect over the data folder's tables registered as
views under their own names, what the job of the same name returns.  Tests
run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
