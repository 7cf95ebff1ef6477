"""Rankings and running sums that avoid sorting a large table or group in a single task.

A sort order lists expressions to sort ascending, such as ``("-item_effect", "item_id")``, and must
not have ties.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_columns
from halfstar.sources.scratch import checkpoint

SortOrder = Sequence[str]


def top_k(df: DataFrame, order: SortOrder, k: int, place: str = "place") -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Only each partition's top ``k`` are merged."""
    top_rows = df.orderBy(*map(F.expr, order)).limit(k)
    return (
        top_rows.select(
            *aliased_columns(sort_key=f"struct({', '.join(order)})", entry="struct(*)")
        )
        .agg(
            *aliased_columns(
                entries="sort_array(collect_list(struct(sort_key, entry))).entry"
            )
        )
        .selectExpr("posexplode(entries) AS (pos, entry)")
        .selectExpr(f"pos + 1 AS {place}", "entry.*")
    )


def top_k_per_group(
    df: DataFrame, group_key: str, order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the window group limit before the shuffle (for ``k`` up to 1,000 by default),
    so even a very large group shuffles at most ``k`` rows per task.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {group_key} ORDER BY {', '.join(order)})"
    )
    return df.select("*", *aliased_columns(place=rank_expr)).where(f"place <= {int(k)}")


def with_running_sums(df: DataFrame, order: SortOrder, **exprs: str) -> DataFrame:
    """Add an inclusive running sum of each non-null expression, named after its keyword.

    The table is range-partitioned. Each partition computes a local running sum, offset by the
    totals of the preceding partitions. Only one row of totals per partition is collected.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*map(F.expr, order)).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy("_range").agg(
        *aliased_columns(
            **{f"_before_{name}": f"sum({expr})" for name, expr in exprs.items()}
        )
    )
    totals_pdf = totals.toArrow().to_pandas().set_index("_range").sort_index()
    offsets_pdf = totals_pdf.cumsum().shift(fill_value=0).reset_index()
    offsets = df.sparkSession.createDataFrame(
        pa.Table.from_pandas(offsets_pdf), totals.schema
    )

    window = f"PARTITION BY _range ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    running_sums = {
        name: f"_before_{name} + sum({expr}) OVER ({window})"
        for name, expr in exprs.items()
    }
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, *aliased_columns(**running_sums)
    )
