"""Reference SQL of queries whose result plain SQL can state.

Each ``<query>.sql`` file sits beside the module that implements the query
and is written for DuckDB over the landed tables registered as views under
their own names. Tests run both and compare the results as bags of rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def oracle_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def oracle_queries() -> dict[str, str]:
    return {name: path.read_text() for name, path in oracle_files().items()}
