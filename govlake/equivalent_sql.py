"""Reference DuckDB SQL for validating the built-in queries on small inputs.

Each statement is stored next to its query as `sql/<query>.sql` and reads the inputs as views of the same name. If a
query also returns implementation-specific hashes or ids, `<query>_fixed_columns.sql` covers the remaining columns.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_statements(sql_dir: Path) -> dict[str, str]:
    """Load a directory's SQL statements, keyed by file stem, with the shared view definitions prepended to each."""
    shared_views = (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    statements = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(sql_dir.glob("*.sql"))
    }
    return {
        name: f"{shared_views}SELECT * FROM (\n{sql})"
        for name, sql in statements.items()
    }


def load_library_statements() -> dict[str, str]:
    return {
        name: sql
        for sql_dir in sorted(_PACKAGE_DIR.glob("*/sql"))
        for name, sql in load_sql_statements(sql_dir).items()
    }
