"""Helpers for adding result columns to a DataFrame without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name.

    Using a generator stops Catalyst from inlining an expensive struct in later filters and lambdas.
    """
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in rows.select(fields).columns}
    return rows.select(
        *(_quoted_column(n) for n in rows.columns if n.lower() not in field_names),
        fields,
    )


def alias_by_position(docs: DataFrame) -> list[Column]:
    """Alias the columns of ``docs`` as ``_0``, ``_1``, ... to avoid clashing with internal ones."""
    return [
        _quoted_column(name).alias(f"_{index}")
        for index, name in enumerate(docs.columns)
    ]


def restore_columns(
    rows: DataFrame, docs: DataFrame, /, **result_exprs: str
) -> DataFrame:
    """Undo ``alias_by_position(docs)``, then replace or append the ``result_exprs`` columns."""
    columns = []
    for index, name in enumerate(docs.columns):
        if name.lower() in result_exprs:
            columns.append(F.expr(result_exprs.pop(name.lower())).alias(name.lower()))
        else:
            columns.append(F.col(f"_{index}").alias(name))
    return rows.select(
        *columns, *(F.expr(expr).alias(name) for name, expr in result_exprs.items())
    )


def let(body: str, **bindings: str) -> str:
    """Build a SQL let-expression that evaluates each binding once, in order, and then ``body``."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
