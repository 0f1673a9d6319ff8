"""Reference definitions of the named queries in plain DuckDB SQL.

Each query with a fully specified result has a ``<query>.sql`` file next to its module. The file
defines the query's semantics without regard to performance, and tests compare the Spark job to it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_VIEWS = Path(__file__).with_name("shared_views.sql")


def get_definition_path(query: Callable) -> Path:
    """Return the path of a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_sql_definition(query: Callable) -> str:
    """Load a query's reference SQL as one statement over views named after data folder tables."""
    return with_shared_views(get_definition_path(query).read_text(encoding="utf-8"))


def with_shared_views(sql: str) -> str:
    """Wrap ``sql`` in a statement that lets it reference the views in ``shared_views.sql``."""
    return f"{SHARED_VIEWS.read_text(encoding='utf-8')}SELECT * FROM (\n{sql}\n)"
