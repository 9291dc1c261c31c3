"""DuckDB SQL reference implementations of the queries, used as a specification and as expected results in tests.

Each file is one SELECT. It references the input tables by name, along with any other files in this directory that it
declares in a `-- uses:` directive. An `-- insert:` directive inlines another complete statement, whose input table
names then resolve in the enclosing scope. These statements favor readability over performance.
"""

import re
from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str, **overrides: str) -> str:
    """Return the named statement as executable SQL. `overrides` maps dependency names to replacement SQL."""
    return with_dependencies(_load_sql(name), **overrides)


def with_dependencies(query: str, **overrides: str) -> str:
    """Prepend the direct and transitive dependencies of `query` as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        directives = (
            line.removeprefix(_USES_DIRECTIVE)
            for line in sql.splitlines()
            if line.startswith(_USES_DIRECTIVE)
        )
        for name in " ".join(directives).split():
            if name not in dependencies:
                dependency_sql = overrides.get(name) or _load_sql(name)
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if dependencies else query


def _load_sql(name: str) -> str:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"^-- insert: (\w+)$",
        lambda match: statement(match[1]),
        sql,
        flags=re.MULTILINE,
    )
