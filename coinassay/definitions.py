"""Reference SQL queries that define the expected job outputs, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per result. They share no code with the Spark
jobs, which are tested against them. A file's ``-- uses:`` line declares the other files it reads as
tables; its only other dependencies are the input tables.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def find_sql_files(*roots: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for root in (PACKAGE_DIR, *roots)
        for path in sorted(root.glob("**/sql/*.sql"))
    }


def build_query(name: str, *roots: Path) -> str:
    """Build a standalone query from the named file, with its dependencies as CTEs. ``roots`` adds search paths."""
    files = find_sql_files(*roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8").strip()
            for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
                for dependency in line.split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
