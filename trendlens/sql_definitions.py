"""Loads the DuckDB reference queries that each job's output is tested against.

Queries are stored in the `sql` folder of the job's package. They read the input tables as views
with the same names, and may use the shared CTEs in `sources/sql/common_tables.sql`.
`$name` expands to another query from the same package, inlined as a subquery.
"""

import re
from importlib.resources import files


def prepend_common_ctes(statement: str) -> str:
    """Prepend the shared CTEs to make a statement self-contained."""
    common_ctes = _read("sources", "common_tables")
    return f"WITH RECURSIVE\n{common_ctes}\nSELECT * FROM (\n{statement}\n)"


def load_sql_definition(package: str, name: str) -> str:
    """Load `<package>/sql/<name>.sql` as a self-contained query."""
    return prepend_common_ctes(_read(package, name))


def _read(package: str, name: str) -> str:
    sql = (files("trendlens") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"(?<=FROM )\$(\w+)", lambda match: f"(\n{_read(package, match[1])}\n)", sql
    )
