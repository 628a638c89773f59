"""Load the DuckDB reference SQL statements that the jobs are tested against.

The statements favor simplicity over scalability and share no code with the jobs. Each one reads input tables by name
and declares dependencies on other statements with a `-- with: first, second AS alias` directive.
"""

import re
from importlib.resources import files


def expected_sql(name: str, bookings_from: str | None = None) -> str:
    """Return the named statement as one query. `bookings_from` names a statement that replaces the raw table."""
    query = prepend_ctes(_get_statement_sql(name))
    if bookings_from is None:
        return query
    override_query = (
        f"WITH bookings AS (SELECT * FROM stand_in) SELECT * FROM (\n{query}\n)"
    )
    return f"WITH stand_in AS MATERIALIZED (\n{expected_sql(bookings_from)}\n)\nSELECT * FROM ({override_query})"


def prepend_ctes(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as common table expressions (CTEs)."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for directive in re.findall(r"^-- with: (.+)$", query, re.MULTILINE):
        for dependency in directive.split(", "):
            name, _, alias = dependency.partition(" AS ")
            dependencies |= _resolve_dependencies(_get_statement_sql(name)) | {
                alias or name: _get_statement_sql(name)
            }
    return dependencies


def _get_statement_sql(name: str) -> str:
    for folder in files(__package__).iterdir():
        if folder.is_dir() and (folder / f"{name}.sql").is_file():
            return (folder / f"{name}.sql").read_text(encoding="utf-8")
    raise KeyError(f"No statement is named {name}")
