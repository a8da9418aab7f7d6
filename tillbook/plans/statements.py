"""Reference implementations of the jobs as plain DuckDB SQL over the input tables.

The statements are stored next to the jobs as ``<name>.sql``. They favor clarity over scalability,
so they serve as documentation and as an independent check in the tests. A first line such as
``-- uses: clean_lines, first_labels`` declares a statement's dependencies.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _add_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    if first_line.startswith(_USES_DIRECTIVE):
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
            _add_with_dependencies(dependency.strip(), ctes)
    ctes.setdefault(name, sql)


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained query with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _add_with_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
