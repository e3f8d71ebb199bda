"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to verify job output.

The queries are stored in each package's ``sql`` folder and read the input tables through views of the same names.
They favour readability over performance. ``{{name}}`` includes the contents of another SQL file.
"""

import re
from importlib.resources import files

_PACKAGES = ("sources", "operators", "plans", "streaming")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_duckdb_sql(name: str) -> str:
    """Load the named SQL query and recursively expand its includes."""
    for package in _PACKAGES:
        file = files(f"{__package__}.{package}") / "sql" / f"{name}.sql"
        if file.is_file():
            return _INCLUDE_PATTERN.sub(
                lambda match: load_duckdb_sql(match[1]),
                file.read_text(encoding="utf-8"),
            ).strip()
    raise KeyError(f"no SQL named {name!r}")
