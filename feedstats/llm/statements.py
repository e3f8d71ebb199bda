"""Reference implementations of selected jobs in plain DuckDB SQL, used by the tests to validate job output."""

from importlib.resources import files


def load_duckdb_sql(name: str) -> str:
    """Load the named query from the ``sql`` directory. It expects each input table as a view of the same name."""
    return (
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8").strip()
    )
