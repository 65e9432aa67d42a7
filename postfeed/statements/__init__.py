"""Reference queries for the jobs, written in plain DuckDB SQL and not intended to scale.

A job's statement is the ``.sql`` file of the same name next to its module. It references the input
tables by name, along with the views in this package, which define logic shared by several jobs. The
statements are a concise, exact specification of each result, and tests check the jobs against them.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).parent


def _statement_file(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def has_statement(job: Callable) -> bool:
    """Return whether ``job`` has reference SQL. Page parsing, estimation and model jobs do not."""
    return _statement_file(job).exists()


def build_statement(job: Callable) -> str:
    """Build a self-contained reference query for ``job`` with its default parameters."""
    query = _statement_file(job).read_text("utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Return the shared views that ``query`` transitively depends on, in topological order."""
    dependencies = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", query):
        view_path = _VIEWS_DIR / f"{name}.sql"
        if view_path.exists():
            sql = view_path.read_text("utf-8")
            dependencies |= _resolve_view_dependencies(sql) | {name: sql}
    return dependencies
