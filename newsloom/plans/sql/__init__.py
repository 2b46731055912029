"""DuckDB SQL reference implementations of the exact jobs, used by tests to verify results.

The queries are brute-force implementations intended for small datasets and never run on Spark.
Each SQL file, in this package or next to the streaming jobs, defines the relation of the same name. Its
``-- uses:`` lines declare its dependencies. An override such as ``catalogue=extended_catalogue`` substitutes
one file for another throughout the statement.
"""

import re
from pathlib import Path

import newsloom

_SQL_FILES = {path.stem: path for path in Path(newsloom.__file__).parent.rglob("*.sql")}


def names() -> set[str]:
    """Return the names of all relations."""
    return set(_SQL_FILES)


def _add_definition(name: str, source: str, definitions: dict[str, str]) -> None:
    if name in definitions:
        return
    sql = _SQL_FILES[source].read_text()
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            relation, _, override = dependency.partition("=")
            _add_definition(relation, override or relation, definitions)
    definitions[name] = sql


def build_statement(name: str) -> str:
    """Build a single query that computes a relation from the input table views, with dependencies as CTEs."""
    definitions: dict[str, str] = {}
    _add_definition(name, name, definitions)
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
