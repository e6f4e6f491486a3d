"""Reference SQL definitions of the reports, in DuckDB's dialect.

Each ``sql/<name>.sql`` file defines a report's expected output as simply as possible, without regard
for scale, and the tests compare the Spark jobs against it. A ``-- uses:`` directive lists the
definitions that a file depends on. A ``-- like:`` directive reuses another definition's full statement,
with the parameter substitutions given by ``-- but: old => new`` directives.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_LIKE_DIRECTIVE = re.compile(r"^-- like: (.+)$", re.MULTILINE)
_BUT_DIRECTIVE = re.compile(r"^-- but: (.+) => (.+)$", re.MULTILINE)


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single SQL statement over the input tables."""
    return prepend_dependencies(f"-- uses: {name}\nSELECT * FROM {name}")


def prepend_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in ", ".join(_USES_DIRECTIVE.findall(sql)).replace(",", " ").split():
            if name not in dependencies:
                body = _load_sql_body(name)
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def _load_sql_body(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    if not (like_match := _LIKE_DIRECTIVE.search(sql)):
        return sql
    statement = _USES_DIRECTIVE.sub("", get_definition_sql(like_match[1]))
    for old, new in _BUT_DIRECTIVE.findall(sql):
        if old not in statement:
            raise ValueError(
                f"{name} changes {old!r}, which {like_match[1]} does not contain"
            )
        statement = statement.replace(old, new)
    return statement
