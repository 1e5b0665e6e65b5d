"""DuckDB statements of what some jobs return, kept beside their code.

Each <job>.sql file in the package states one job's result over views named
after the tables (ga_events, ga_events_intraday, events_treated), written
independently of the Spark plan (plain sliding frames, no slicing) so the
test suite can compare the two.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name → SQL text, for every .sql file in the package."""
    return {path.stem: path.read_text() for path in sorted(PACKAGE.rglob("*.sql"))}
