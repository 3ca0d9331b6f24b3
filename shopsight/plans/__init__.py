"""End-to-end jobs: read the inputs under a root folder, run operators, store results.

Every job takes ``(spark, root)`` plus optional run parameters and returns a
lazy DataFrame (or the stored result read back, for jobs that store).
"""

from pathlib import Path


def reference_sql(name: str) -> str:
    """SQL text (DuckDB dialect) stating what a job returns, kept beside the job code."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
