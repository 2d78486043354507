"""DuckDB statements that say independently what the corpus queries return. The tests compare the two."""

from importlib.resources import files

_SQL_DIR = files("tallyhouse.llm") / "sql"


def names() -> list[str]:
    """The queries that have a statement."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """A query's statement, to run where the tables are views."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
