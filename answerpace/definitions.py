"""Reference SQL implementations of the queries, in DuckDB's dialect.

They favour clarity over performance, and the tests validate the Spark jobs against them. Each is
stored in the ``sql`` directory next to its query and may use the views in ``sql/shared_views.sql``.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to make ``statement`` self-contained."""
    views = (_PACKAGE / "sql" / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{statement})"


def sql_definitions() -> dict[str, str]:
    """Return the reference SQL for each query that SQL can express, keyed by query name."""
    return {
        path.stem: with_shared_views(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }
