"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition lives in the `sql` folder next to its query's code and favors clarity over
scalability. The tests compare the Spark results against them. A statement may reference other
statements by name and call the single-argument macros in `functions/sql`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_MACROS = {path.stem: path for path in _PACKAGE_DIR.glob("functions/sql/*.sql")}
_STATEMENTS = {
    path.stem: path
    for path in _PACKAGE_DIR.glob("*/sql/*.sql")
    if path.stem not in _MACROS
}


def list_definition_names() -> list[str]:
    return sorted(_STATEMENTS)


def build_sql_definition(name: str) -> str:
    """Build a self-contained statement over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(_STATEMENTS[dep])})"
        for dep in _resolve_dependencies(name)
    )
    return _expand_macros(f"WITH {ctes}\nSELECT * FROM {name}")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by `name`."""
    refs = re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_sql(_STATEMENTS[name]))
    deps = (
        dep for ref in refs if ref in _STATEMENTS for dep in _resolve_dependencies(ref)
    )
    return list(dict.fromkeys([*deps, name]))


def _expand_macros(sql: str) -> str:
    def expand(match: re.Match) -> str:
        macro, argument = match.groups()
        return f"({_expand_macros(_read_sql(_MACROS[macro]).replace('$1', argument))})"

    return re.sub(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)", expand, sql)


def _read_sql(path: Path) -> str:
    return path.read_text(encoding="utf-8")
