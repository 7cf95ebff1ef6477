"""Size-aware, skew-tolerant joins between fact tables and lookups with few rows per key.

A ``Lookup`` tracks its measured size. If it fits the broadcast limit, it is broadcast and the facts
are not shuffled. Otherwise a shuffle join is used, with each hot key salted across as many tasks as
its row count requires.
"""

import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from halfstar.functions.sql import double, aliased_columns
from halfstar.session import BROADCAST_LIMIT, ROWS_PER_TASK, compute_task_count
from halfstar.sources.scratch import checkpoint_with_metrics

_WORD_BYTES = 8
_MAX_HOT_KEYS = 100_000

# Expected number of sampled rows, during hot key detection, for a key that exactly fills one task.
_HOT_KEY_SAMPLE_HITS = 200

# A table that is rebroadcast in every step of a job splits the broadcast limit over this many steps.
_SALT_SHARING_STEPS = 32


@dataclass(frozen=True)
class Lookup:
    """A materialized table with its join keys and upper bounds on its size."""

    rows: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    variable_bytes: int = 0
    n_sends: int = 1

    @classmethod
    def build(cls, rows: DataFrame, *keys: str) -> "Lookup":
        """Checkpoint a derived table, measuring its size in the same pass."""
        checkpointed, size_metrics = checkpoint_with_metrics(
            rows, **_size_aggregates(rows)
        )
        return cls(checkpointed, keys, **size_metrics)

    @classmethod
    def measure(cls, rows: DataFrame, *keys: str) -> "Lookup":
        """Create a lookup by measuring an already materialized table."""
        return cls(
            rows,
            keys,
            **rows.agg(*aliased_columns(**_size_aggregates(rows))).first().asDict(),
        )

    def select(self, *columns: str, **fixed_width_exprs: str) -> "Lookup":
        """Select the join keys and ``columns``, and add computed fixed-width columns."""
        return replace(
            self,
            rows=self.rows.select(
                *self.keys, *columns, *aliased_columns(**fixed_width_exprs)
            ),
        )

    def where(self, condition: str) -> "Lookup":
        """Filter the rows by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def on(self, *keys: str) -> "Lookup":
        """Use ``keys`` as the join keys, dropping rows where any of them is null."""
        return replace(self, rows=self.rows.dropna(subset=list(keys)), keys=keys)

    def renamed(self, **new_names: str) -> "Lookup":
        """Rename columns, including join keys, to match the fact table."""
        rows = self.rows.toDF(
            *(new_names.get(name, name) for name in self.rows.columns)
        )
        return replace(
            self, rows=rows, keys=tuple(new_names.get(key, key) for key in self.keys)
        )

    def recurring(self) -> "Lookup":
        """Lower the broadcast limit for repeated joins, whose broadcasts accumulate on the driver."""
        return replace(self, n_sends=_SALT_SHARING_STEPS)

    def fits_broadcast(self) -> bool:
        """Return whether the estimated in-memory size is within the broadcast limit."""
        n_bytes = (
            self.n_rows * _WORD_BYTES * (1 + len(self.rows.columns))
            + self.variable_bytes
        )
        return n_bytes * self.n_sends <= BROADCAST_LIMIT.of(self.rows.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the rows with a size-based broadcast or merge hint, for joins with no hot keys."""
        return (
            F.broadcast(self.rows) if self.fits_broadcast() else self.rows.hint("merge")
        )


def attach(
    facts: DataFrame, *lookups: Lookup, how: str = "left", n_rows: int | None = None
) -> DataFrame:
    """Join each lookup to ``facts``; ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.

    A lookup too large to broadcast requires an extra pass over the facts' join keys, so materialize
    expensive facts first. If the facts' ``n_rows`` is given, such a join is partitioned by row
    count. Spark sizes partitions by compressed bytes, which greatly underestimates the memory that
    narrow rows need.
    """
    joined = facts
    for lookup in lookups:
        if lookup.fits_broadcast():
            joined = joined.join(lookup.hinted(), list(lookup.keys), how)
        else:
            hot_keys = find_hot_keys(
                facts, lookup.keys, ROWS_PER_TASK.of(facts.sparkSession)
            )
            joined = _salted_join(joined, lookup, hot_keys, how, n_rows)
    return joined.select(*dict.fromkeys([*facts.columns, *joined.columns]))


class ReusableFacts(AbstractContextManager):
    """A materialized fact table that an iterative fit joins to successive lookups.

    For lookups too large to broadcast, the facts are salted, shuffled and sorted once per join key
    and cached until the context exits, so subsequent joins shuffle only the lookup.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._layouts: dict[tuple[str, ...], tuple[DataFrame, Lookup]] = {}

    def attach(self, lookup: Lookup) -> DataFrame:
        """Left-join the facts with ``lookup``."""
        if lookup.fits_broadcast():
            return attach(self.rows, lookup)
        if lookup.keys not in self._layouts:
            self._layouts[lookup.keys] = self._lay_out(lookup.keys)
        facts, hot_keys = self._layouts[lookup.keys]
        return facts.join(
            _replicate_lookup(lookup, hot_keys), [*lookup.keys, "_salt"], "left"
        ).drop("_salt")

    def __exit__(self, *exc_info: object) -> None:
        while self._layouts:
            _, (facts, _) = self._layouts.popitem()
            facts.unpersist()

    def _lay_out(self, keys: tuple[str, ...]) -> tuple[DataFrame, Lookup]:
        spark = self.rows.sparkSession
        hot_keys = find_hot_keys(self.rows, keys, ROWS_PER_TASK.of(spark))
        facts = (
            _salt_facts(self.rows, hot_keys)
            .repartition(compute_task_count(spark, self.rows.count()), *keys, "_salt")
            .sortWithinPartitions(*keys, "_salt")
            .persist()
        )
        # Spark only uses a cache's partitioning and sort order once it is materialized.
        facts.count()
        return facts, hot_keys


class ReusableLookup(AbstractContextManager):
    """A static lookup that is joined to successive small batches of facts.

    If it is too large to broadcast, it is shuffled and sorted once and cached until the context
    exits, so each join shuffles only the batch.
    """

    def __init__(self, lookup: Lookup) -> None:
        self.lookup = lookup
        self._layout: DataFrame | None = None

    def hinted(self) -> DataFrame:
        """Return the rows, broadcast or pre-partitioned so that a join does not shuffle them."""
        if self.lookup.fits_broadcast():
            return self.lookup.hinted()
        if self._layout is None:
            rows, keys = self.lookup.rows, self.lookup.keys
            # Spark would reshuffle a join side with fewer partitions than the session setting.
            shuffle_partitions = int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            n_tasks = max(
                compute_task_count(rows.sparkSession, self.lookup.n_rows),
                shuffle_partitions,
            )
            self._layout = (
                rows.repartition(n_tasks, *keys).sortWithinPartitions(*keys).persist()
            )
            self._layout.count()
        return self._layout.hint("merge")

    def matches(self, facts: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in ``facts``, deduplicating its keys to avoid skew."""
        keys = list(self.lookup.keys)
        return facts.select(*keys).distinct().join(self.hinted(), keys)

    def narrowed_to(self, facts: DataFrame) -> Lookup:
        """Return a lookup for ``attach``, filtered to the keys in ``facts`` unless broadcastable."""
        if self.lookup.fits_broadcast():
            return self.lookup
        return Lookup.build(self.matches(facts), *self.lookup.keys)

    def __exit__(self, *exc_info: object) -> None:
        if self._layout is not None:
            self._layout.unpersist()
            self._layout = None


def partition_by_key(
    facts: DataFrame,
    key: str,
    n_rows: int,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    fan_out: int = 1,
) -> list[DataFrame]:
    """Split the prepared facts into disjoint sets of keys, for an aggregate larger than its input.

    When a typical key's rows are smaller than their partial aggregates, shuffling the rows is
    cheaper, so those keys are repartitioned up front. Hot keys are returned separately without
    repartitioning, so their partial aggregates are shuffled instead. Aggregate each DataFrame and
    union the results.

    If each fact expands to ``fan_out`` rows after the shuffle, the task count scales by that factor.
    """
    n_tasks = compute_task_count(facts.sparkSession, n_rows * fan_out)
    hot_keys = find_hot_keys(facts, [key], rows_per_task=n_rows // n_tasks + 1).select()
    if hot_keys.n_rows == 0:
        return [prepare(facts).repartition(n_tasks, key)]
    return [
        prepare(attach(facts, hot_keys, how="left_anti")).repartition(n_tasks, key),
        prepare(attach(facts, hot_keys, how="left_semi")),
    ]


def find_hot_keys(facts: DataFrame, keys: Sequence[str], rows_per_task: int) -> Lookup:
    """Find keys with too many rows for one task, and the number of ``_salts`` each one needs.

    Counts are estimated from a sample. This only affects the query plan; every row is still joined.
    Only the top ``_MAX_HOT_KEYS`` are returned, so any key beyond that limit has under 1/100,000 of
    the rows.
    """
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / rows_per_task)
    hot_keys = (
        facts.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                _salts=f"CAST(ceil(count(*) / {double(fraction * rows_per_task)}) AS INT)"
            )
        )
        .where("_salts > 1")
    )
    return Lookup.build(hot_keys.orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS), *keys)


def _salted_join(
    facts: DataFrame, lookup: Lookup, hot_keys: Lookup, how: str, n_rows: int | None
) -> DataFrame:
    keys, lookup_df = list(lookup.keys), lookup.hinted()
    if hot_keys.n_rows:
        keys, facts, lookup_df = (
            [*keys, "_salt"],
            _salt_facts(facts, hot_keys),
            _replicate_lookup(lookup, hot_keys),
        )
    if n_rows is not None:
        n_tasks = compute_task_count(facts.sparkSession, n_rows + lookup.n_rows)
        facts, lookup_df = (
            side.repartition(n_tasks, *keys) for side in (facts, lookup_df)
        )
    return facts.join(lookup_df, keys, how).drop("_salt")


def _salt_facts(facts: DataFrame, hot_keys: Lookup) -> DataFrame:
    """Assign each fact a ``_salt`` in its key's range. Null keys never match, so any salt works.

    The salt hashes the row's values, which spreads rows from the same input partition, with the
    partition id, which spreads even duplicate rows. Both are deterministic across task retries.
    """
    has_null_key = " OR ".join(f"{key} IS NULL" for key in hot_keys.keys)
    hashable_columns = (
        f"`{name}`"
        for name, dtype in facts.dtypes
        if not re.search("map<|variant", dtype)
    )
    row_hash = f"hash(spark_partition_id(), {', '.join(hashable_columns)})"
    salt = f"IF({has_null_key}, {row_hash}, IF(_salts IS NULL, 0, pmod({row_hash}, _salts)))"
    return _with_salt_counts(facts, hot_keys).select(
        *facts.columns, *aliased_columns(_salt=salt)
    )


def _replicate_lookup(lookup: Lookup, hot_keys: Lookup) -> DataFrame:
    """Replicate each lookup row once per ``_salt`` value of its key."""
    salt = "explode(sequence(0, coalesce(_salts, 1) - 1))"
    replicated = _with_salt_counts(lookup.rows, hot_keys).select(
        *lookup.rows.columns, *aliased_columns(_salt=salt)
    )
    return replicated.hint("merge")


def _with_salt_counts(rows: DataFrame, hot_keys: Lookup) -> DataFrame:
    """Add ``_salts``. Hot keys are capped at ``_MAX_HOT_KEYS``, so they can always be broadcast."""
    return rows.join(F.broadcast(hot_keys.rows), list(hot_keys.keys), "left")


def _size_aggregates(rows: DataFrame) -> dict[str, str]:
    bytes_per_row = " + ".join(
        _variable_bytes_expr(f"`{f.name}`", f.dataType) for f in rows.schema
    )
    return {
        "n_rows": "count(*)",
        "variable_bytes": f"coalesce(sum({bytes_per_row}), 0)",
    }


def _variable_bytes_expr(value: str, data_type: DataType) -> str:
    """Build a SQL expression for the bytes ``value`` uses beyond its fixed one-word slot."""
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({value}) + {_WORD_BYTES}L, 0)"
    if isinstance(data_type, ArrayType):
        element_bytes = _variable_bytes_expr("element", data_type.elementType)
        merge_expr = f"(total, element) -> total + {_WORD_BYTES} + {element_bytes}"
        return f"coalesce(aggregate({value}, {2 * _WORD_BYTES}L, {merge_expr}), 0)"
    if isinstance(data_type, MapType | StructType):
        raise TypeError(
            f"A lookup cannot measure {value} of type {data_type.simpleString()}"
        )
    return "0L"
