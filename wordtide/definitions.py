"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each definition specifies a query's expected result for the tests and is not designed to scale. It is stored next to
the query's module as ``sql/<query name>.sql`` and builds on the CTEs in ``sources/feed.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

FEED_SQL_PATH = Path(__file__).parent / "sources" / "feed.sql"


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for ``query`` as one statement over the stored tables, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    return f"{FEED_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
