"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.plans import (
    diagnostics,
    effects,
    loading,
    profile,
    recommendations,
    samples,
    scores,
    serving,
    splits,
    streams,
    structure,
    taste,
)

_QUERY_MODULES = (
    loading,
    profile,
    samples,
    structure,
    splits,
    effects,
    scores,
    diagnostics,
    taste,
    recommendations,
    serving,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
    if not name.startswith("_")
}


def get_sql_definition(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
