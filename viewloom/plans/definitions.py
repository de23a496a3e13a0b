"""Load the reference SQL definitions stored next to the jobs.

Each definition specifies a job's expected result in DuckDB SQL, favouring clarity over scalability.
A ``-- uses: a, b as c`` line includes other definitions as CTEs. Each CTE is visible to the definitions
listed after it and shadows any input table with the same name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Return a self-contained query over the input tables, with dependencies inlined as CTEs."""
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if not uses_match:
        return query
    dependencies = (entry.split(" as ") for entry in uses_match.group(1).split(", "))
    ctes = ", ".join(
        f"{names[-1]} AS (\n{load_sql_definition(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
