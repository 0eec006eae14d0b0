"""DuckDB reference queries for selected jobs, stored as .sql files next to the job code.

The queries read the input tables as views and independently verify the Spark results.
"""

from __future__ import annotations

from pathlib import Path


def statements() -> dict[str, str]:
    """Return the reference queries, keyed by job name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }
