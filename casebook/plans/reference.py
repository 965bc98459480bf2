"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes, over the raw tables registered as views
under their own names, the rows the job of the same name must return. The
test suite runs both and compares them; the SQL is a specification, never an
execution path of the library.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name -> reference SQL text."""
    folder = resources.files("casebook.plans") / "sql"
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
