"""Helpers for building Spark SQL literals, expressions and aliases."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one column per expression, aliased to its keyword, for ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def double(value: float | None) -> str:
    """Return a full-precision DOUBLE literal; a bare ``0.25`` would be parsed as DECIMAL."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def array(elements: Iterable[str]) -> str:
    """Return an array expression with the given elements."""
    return f"array({', '.join(elements)})"


def double_array(values: Iterable[float]) -> str:
    """Return an ARRAY<DOUBLE> literal."""
    return f"CAST({array(map(double, values))} AS ARRAY<DOUBLE>)"


def bigint_array(values: Iterable[int]) -> str:
    """Return an ARRAY<BIGINT> literal."""
    return f"CAST({array(f'{int(value)}L' for value in values)} AS ARRAY<BIGINT>)"


def is_in(column: str, ids: Iterable[int]) -> str:
    """Return an IN predicate on ``column``, or ``false`` if ``ids`` is empty."""
    in_list = ", ".join(f"{int(value)}L" for value in ids)
    return f"({column} IN ({in_list}))" if in_list else "false"


def case_when(key: str, cases: Mapping[int, object], data_type: str) -> str:
    """Return a CASE expression that maps ``key`` through ``cases``, defaulting to null."""
    branches = " ".join(
        f"WHEN {value} THEN {result}" for value, result in cases.items()
    )
    return f"CAST({f'CASE {key} {branches} END' if cases else 'NULL'} AS {data_type})"
