"""Reference SQL for each job's result, stored next to the job's code in a file named after the job.

The queries use the DuckDB dialect, read the extract's tables and assume the job's default arguments. They are a concise
specification of each result, and the tests validate the Spark jobs against them. DuckDB uses floating-point division
while the jobs use decimal division, so ties may round differently for quantities in the millions.
"""

from __future__ import annotations

from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }
