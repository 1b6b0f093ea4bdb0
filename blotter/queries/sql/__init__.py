"""Reference implementations of the queries in DuckDB SQL, which the tests use for expected results.

Each file is named after its query and reads the tables as views. ``{{ name }}`` includes another
file as a subquery; the files in ``shared`` are used only as includes.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def load_statement(name: str, extra_folders: Sequence[Path] = ()) -> str | None:
    """Load the named SQL statement with its includes expanded, or return None if the file does not exist."""
    candidate_paths = [
        folder / f"{name}.sql"
        for folder in (_SQL_DIR, _SQL_DIR / "shared", *extra_folders)
    ]
    sql_path = next((path for path in candidate_paths if path.exists()), None)
    if sql_path is None:
        return None
    return _INCLUDE_PATTERN.sub(
        lambda include: "(\n" + load_statement(include[1], extra_folders) + ")",
        sql_path.read_text("utf-8"),
    )
