"""Reference SQL definitions of what the jobs compute.

Definitions live in each package's ``sql`` directory. They are written for DuckDB, favour clarity over
scale, and query views named after the extracts. Tests compare the Spark jobs' output against them.
A ``-- uses: a, b`` line declares dependencies on other definitions.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_find_sql_files())


def load_sql_definition(name: str) -> str:
    """Return a definition as a self-contained query, with its dependencies inlined as CTEs."""
    files, ctes = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
