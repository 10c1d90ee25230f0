"""DuckDB reference queries that tests use to verify each job's output.

Each query lives in ``sql/NAME.sql`` next to the job's code and reads the tables of a Parquet export.
A ``-- uses: a, b`` directive includes other reference queries as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

LIBRARY_DIR = Path(__file__).parent


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load the queries in the library and ``extra_dirs``, keyed by name, with dependencies inlined as CTEs."""
    queries = {
        path.stem: path.read_text()
        for root in (LIBRARY_DIR, *extra_dirs)
        for path in root.glob("*/sql/*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", queries[name], re.MULTILINE))
        )
        return list(
            dict.fromkeys(
                resolved
                for dep in direct_deps
                for resolved in (*resolve_dependencies(dep), dep)
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{queries[dep]})" for dep in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})" if ctes else queries[name]
        )

    return {name: build_query(name) for name in queries}
