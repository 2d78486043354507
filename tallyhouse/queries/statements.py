"""DuckDB statements that say independently what the queries return. The tests compare the two.

Each file in ``sql/`` is one SELECT. A line ``-- uses: a, b`` lets it read other files as tables.
"""

import re
from importlib.resources import files

_SQL_DIR = files("tallyhouse.queries") / "sql"


def names() -> list[str]:
    """The names of all statements, including those that only serve others."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """A statement complete with all that it uses, to run where the raw tables are views."""
    return with_dependencies(_text(name))


def with_dependencies(select: str) -> str:
    """``select`` preceded by the statements that it uses, as common table expressions."""
    tables = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_text(name)})"
        for name in _resolve_dependencies(select)
    )
    return f"WITH {tables}\nSELECT * FROM (\n{select})" if tables else select


def _text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(select: str) -> list[str]:
    direct = [
        name
        for line in re.findall(r"^-- uses: (.+)$", select, re.MULTILINE)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            name
            for used in direct
            for name in (*_resolve_dependencies(_text(used)), used)
        )
    )
