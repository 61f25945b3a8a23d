"""Load the reference SQL that defines each query's expected result independently of Spark.

The files are written for DuckDB and read from views named after the input tables. A ``$name``
placeholder refers to either the result of ``name.sql`` or one of the macros below. Text macros are
applied with function chaining syntax: ``(cell).$strip``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from claimgraph.catalog import SOURCE_NAMES
from claimgraph.functions.text import MISSING_TOKENS_SQL

_PACKAGE_DIR = Path(__file__).parents[1]

_WHITESPACE_PATTERN = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_STRIP_SQL = (
    f"regexp_replace('^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
# DuckDB lower-cases one code point at a time, which mishandles the dotted capital I and final sigma.
_LOWER_SQL = (
    r"regexp_replace('([\p{Lu}\p{Ll}]\p{Mn}*)Σ(\PL|$)', '\1ς\2', 'g')"
    ".replace('İ', 'i' || chr(775)).lower()"
)
_SQL_MACROS = {
    "strip": _STRIP_SQL,
    "lower": _LOWER_SQL,
    "fold": f"{_STRIP_SQL}.{_LOWER_SQL}",
    "tidy": f"list_transform(lambda p: (p).{_STRIP_SQL}).list_filter(lambda p: p <> '')",
    "tokens": f"({MISSING_TOKENS_SQL})",
    "source_names": str(list(SOURCE_NAMES)),
}


def find_sql_files(*folders: Path) -> dict[str, Path]:
    """Return the SQL files in the package and any additional ``folders``, keyed by file stem."""
    return {
        path.stem: path
        for folder in (_PACKAGE_DIR, *folders)
        for path in folder.rglob("*.sql")
    }


def load_sql(name: str, *folders: Path) -> str:
    """Render a file from ``find_sql_files`` as a standalone statement with dependencies as CTEs."""
    paths = find_sql_files(*folders)
    ctes: dict[str, str] = {}

    def render(stem: str) -> str:
        template = Template(paths[stem].read_text(encoding="utf-8"))
        dependencies = [
            dep for dep in template.get_identifiers() if dep not in _SQL_MACROS
        ]
        for dep in dependencies:
            if dep not in ctes:
                ctes[dep] = render(dep)
        return template.substitute(_SQL_MACROS, **{dep: dep for dep in dependencies})

    query = render(name)
    if not ctes:
        return query
    cte_sql = ",\n".join(
        f"{stem} AS MATERIALIZED (\n{body})" for stem, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
