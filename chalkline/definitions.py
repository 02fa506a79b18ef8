"""Reference implementations of the jobs in DuckDB SQL.

The queries favour readability over performance and share no code with the Spark plans.
Each input table must be registered as a view of the same name.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def build_sql_statement(query: str) -> str:
    """Build a complete statement by prepending the shared definitions in `terms.sql` to a query."""
    return f"{(_PACKAGE_DIR / 'terms.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Load each `sql/<name>.sql` file in the package as a complete statement, keyed by name."""
    return {
        path.stem: build_sql_statement(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE_DIR.glob("**/sql/*.sql"))
    }
