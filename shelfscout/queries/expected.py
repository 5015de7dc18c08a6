"""Load the DuckDB SQL that defines each query's expected result, referencing the input tables by name.

The statements are simple reference implementations, written independently of the Spark plans and not
optimized for scale, so that tests can compare the two. A ``{{name}}`` placeholder expands to the common
table expressions in ``shared/name.sql``.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "shared"


def find_sql_files(extra_dirs: Iterable[Path] = ()) -> dict[str, Path]:
    """Map query names to their SQL files, excluding shared includes."""
    files = [
        *_PACKAGE_DIR.glob("*/*.sql"),
        *(file for directory in extra_dirs for file in directory.glob("*.sql")),
    ]
    return {file.stem: file for file in sorted(files) if file.parent != _SHARED_SQL_DIR}


def load_expected_sql(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Return a query's reference SQL with all includes expanded."""
    return _expand_includes(find_sql_files(extra_dirs)[name])


def _expand_includes(file: Path) -> str:
    sql = file.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_includes(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        sql,
    )
