"""Reference SQL implementations of the named queries, for DuckDB.

Each query's SQL is stored under the query's name in the `sql` folder next to its module. It is
written for clarity rather than speed and is independent of the Spark code; the tests compare the
two. Shared subqueries are stored in `sql/steps` folders. A directive such as
`-- uses: first, second as listings` prepends them to a statement as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_query_sql(query: Callable) -> str | None:
    """Return the full SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return prepend_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs listed in the statement's `-- uses:` directive."""
    directive = _USES_PATTERN.search(statement)
    if not directive:
        return statement
    ctes = ",\n".join(_render_cte(reference) for reference in directive[1].split(", "))
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"


def _render_cte(reference: str) -> str:
    name, _, alias = reference.partition(" as ")
    (path,) = Path(__file__).parent.glob(f"*/sql/steps/{name}.sql")
    body = prepend_ctes(path.read_text(encoding="utf-8"))
    return f"{alias or name} AS (\n{body})"
