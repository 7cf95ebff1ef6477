"""Exact co-occurrence sums for item pairs, reduced within the task that computes them.

This is the sparse product of the user-item matrix with itself, partitioned into tiles:

* Items are hash-partitioned into tiles, and each tile receives the item lists of its items' users.
  It aggregates pairs for a batch of items at a time and passes them to the caller's reducer, so
  the full pair table is never materialized.
* The lists are materialized once. Their replicas, which are many times larger, are created for one
  wave (batch of tiles) at a time and released before the next.
* An item is split only if its users' lists exceed a task's row budget. It is then partitioned by
  user across dedicated tiles. These run in one wave, which merges their partial sums, so the
  partial sums are never materialized.
* A pair needs ``min_common`` users, so the ``min_common - 1`` most active users cannot produce one
  on their own. The lists of these hub users are only probed for candidates found via other users.
* A caller that needs only each item's top neighbours can supply a search over hub-only pairs, and
  one that queries specific users needs only the neighbours in their histories. In both cases, all
  users who dominate the workload or cover much of the catalogue are treated as hubs.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.sql import is_in, aliased_columns
from halfstar.operators.hub_search import HubMatrix, HubSearch
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import top_k
from halfstar.session import ROWS_PER_TASK, compute_task_count
from halfstar.sources.scratch import freeing_shuffles, stage_in_waves

# Approximate maximum length of a shuffled item list. Users with longer histories can become hubs.
MAX_LIST_SIZE = 1000

# A tile processes up to this many times the number of pairs it holds in memory at once.
_ROUNDS_PER_TILE = 32

# Above this many tiles, each task processes several tiles sequentially.
_MAX_TASKS = 200_000

# Minimum number of tiles per core in a wave.
_TILES_PER_CORE = 4

# Every wave scans the materialized lists, so beyond roughly this count the waves get larger instead.
_MAX_WAVES = 64

# A user generating at least 1/N of all pairs is dominant, so there are at most N such users.
_DOMINANT_ITEM_FACTOR = 64

# A user covering at least 1/N of all items is cheaper to process as a dense matrix row than as pairs.
_BROAD_ITEM_FACTOR = 16

# Every tile holds the hubs' full lists. Cap their total size at this multiple of the rows per task.
_HUB_LOAD_FACTOR = 8

# Sentinel tile id for entries that do not search for neighbours.
_NO_TILE = -1

_SUM_COLUMNS = ("n_common", "sum_xy", "sum_xx", "sum_yy")
_PAIR_SCHEMA = "item_x bigint, item_y bigint, n_common bigint, sum_xy double, sum_xx double, sum_yy double"

HubIndexBuilder = Callable[[HubMatrix], HubSearch]


@dataclass(frozen=True)
class PairReductionResult:
    """Reducer output for unsplit items, plus the unreduced pairs of split items, if any."""

    reduced: DataFrame
    split_pairs: DataFrame | None


class Tile:
    """The user lists in one tile. Users and items are indexed from 0 in id order.

    ``lists`` and ``own`` have ``user``, ``item`` and the remaining entry columns. ``lists`` holds
    all entries of the tile's users, and ``own`` holds the entries of the items assigned to the tile.
    """

    def __init__(self, rows: pa.Table, hub_ids: Sequence[int]) -> None:
        self.user_ids, user_indices = np.unique(
            rows["user_id"].to_numpy(), return_inverse=True
        )
        lists, own = (
            _flatten_lists(rows[name], user_indices) for name in ("entries", "own")
        )
        item_indices, self.item_ids = pd.factorize(
            np.append(lists.item_id, own.item_id), sort=True
        )
        lists["item"], own["item"] = np.split(item_indices, [len(lists)])
        order = np.argsort(self.key(lists.user, lists["item"]))
        self.lists = lists.iloc[order]
        self.own = own.sort_values(["item", "user"])
        self._hubs = np.flatnonzero(np.isin(self.user_ids, hub_ids))

    def key(self, row_indices: pd.Series, item_indices: pd.Series | int) -> np.ndarray:
        """Encode (user, item) or (item, item) indices as order-preserving composite keys."""
        return np.asarray(row_indices) * len(self.item_ids) + np.asarray(item_indices)

    def pairs(
        self,
        budget: int,
        min_common: int = 1,
        index_hubs: HubIndexBuilder | None = None,
        expand_queries: bool = False,
    ) -> Iterator[pd.DataFrame]:
        """Yield the sums for item pairs ``x``, ``y`` with at least ``min_common`` common users.

        Each batch covers about ``budget`` terms. Candidate pairs are generated from non-hub users.
        Further candidates come from the search built by ``index_hubs`` and, with ``expand_queries``,
        from the lists of users with a query entry (an entry without a value).
        """
        offsets = np.searchsorted(self.lists.user, np.arange(len(self.user_ids) + 1))
        items = self.lists["item"].to_numpy()
        values = self.lists.value.to_numpy()
        hubs = self._hub_matrix(offsets)
        hub_counts = hubs.rated.sum(axis=1)
        hub_search = index_hubs and index_hubs(hubs)

        is_query = self.own.value.isna()
        is_non_hub = ~self.own.user.isin(self._hubs)
        own = self.own.assign(walks=np.where(is_query, expand_queries, is_non_hub))
        cumulative_cost = np.where(
            own.walks | is_non_hub, np.diff(offsets)[own.user], 1
        ).cumsum()
        batch_ids = cumulative_cost[np.searchsorted(own["item"], own["item"])] // budget
        for start, stop in pairwise(
            [*np.unique(batch_ids, return_index=True)[1], len(own)]
        ):
            batch = own.iloc[start:stop]
            probes = batch[batch.walks]
            left, right = expand_ranges(offsets[probes.user], offsets[probes.user + 1])
            key_indices, pair_keys = pd.factorize(
                self.key(probes["item"].to_numpy()[left], items[right])
            )
            if hub_search:
                batch_items = batch["item"].unique()
                pair_keys = np.append(
                    pair_keys, self.key(*hub_search.partners(batch_items, pair_keys))
                )
            if expand_queries:
                has_value = probes.value.notna().to_numpy()[left]
                left = left[has_value]
                right = right[has_value]
                key_indices = key_indices[has_value]
            x, y = np.divmod(pair_keys, len(self.item_ids))
            max_common = np.bincount(
                key_indices, minlength=len(pair_keys)
            ) + np.minimum(hub_counts[x], hub_counts[y])
            is_candidate = (max_common >= min_common) & (x != y)
            term_indices = np.flatnonzero(is_candidate[key_indices])
            x, y, pair_indices = (
                x[is_candidate],
                y[is_candidate],
                is_candidate.cumsum()[key_indices[term_indices]] - 1,
            )
            terms = _compute_pair_terms(
                probes.value.to_numpy()[left[term_indices]], values[right[term_indices]]
            )
            sums = np.array(
                [np.bincount(pair_indices, term, len(x)) for term in terms], float
            )
            hub_pairs = np.flatnonzero(np.minimum(hub_counts[x], hub_counts[y]))
            sums[:, hub_pairs] += hubs.pair_sums(x[hub_pairs], y[hub_pairs])
            yield pd.DataFrame({"x": x, "y": y, **dict(zip(_SUM_COLUMNS, sums))})[
                sums[0] >= min_common
            ]

    def named_pairs(self, pairs: pd.DataFrame) -> dict[str, np.ndarray]:
        """Convert ``pairs`` to the output columns ``item_x``, ``item_y``, ``n_common`` and the sums."""
        ids = {"item_x": self.item_ids[pairs.x], "item_y": self.item_ids[pairs.y]}
        return ids | {name: pairs[name].to_numpy() for name in _SUM_COLUMNS}

    def _hub_matrix(self, offsets: np.ndarray) -> HubMatrix:
        hub_values = np.full((len(self._hubs), len(self.item_ids)), np.nan)
        for row, hub in zip(hub_values, self._hubs):
            entries = self.lists.iloc[offsets[hub] : offsets[hub + 1]]
            row[entries["item"]] = entries.value
        return HubMatrix(hub_values)


def reduce_pairs(
    entries: DataFrame,
    min_common: int,
    reducer: Callable[[Tile, pd.DataFrame], Mapping[str, np.ndarray]],
    extra_fields: str = "",
    asked: DataFrame | None = None,
    list_size: int = MAX_LIST_SIZE,
    listed: str = "true",
    index_hubs: HubIndexBuilder | None = None,
    may_pair: str | None = None,
) -> PairReductionResult:
    """Apply ``reducer`` to the item pairs with at least ``min_common`` common users.

    All pairs of an item are passed in the same call. ``entries`` is a materialized table, unique on
    ``(user_id, item_id)``, with a ``value`` and any additional numeric columns. Each pair has
    ``n_common`` and, over the common users' values x and y, ``sum_xy``, ``sum_xx`` and ``sum_yy``.
    ``reducer`` returns columns from ``Tile.named_pairs`` or ``extra_fields``.

    ``asked`` is an optional materialized table of distinct user-item queries; only the queried items
    are reduced. Each query appears in its tile's ``own`` entries with a null value, and its user's
    list is sent to that tile. Neighbours that are in none of those lists may be omitted.

    An entry that fails the ``listed`` predicate searches for neighbours but cannot be returned as
    one. With ``index_hubs``, pairs whose common users are all hubs are limited to those it finds.

    ``may_pair`` is a predicate on entries ``x`` and ``y`` that depends only on their items. It is
    used to prune lists before the shuffle, and ``reducer`` must ignore any pairs that fail it.
    """
    spark = entries.sparkSession
    budget = ROWS_PER_TASK.of(spark)
    rows = (
        entries
        if asked is None
        else entries.unionByName(asked, allowMissingColumns=True)
    )
    n_rows = rows.count()
    listed = f"value IS NOT NULL AND ({listed})"
    size_aggs = aliased_columns(
        degree=f"count_if({listed})", n_lists=f"ceil(count(*) / {list_size})"
    )
    expand_queries = asked is not None
    hub_capacity = _HUB_LOAD_FACTOR * budget if index_hubs or expand_queries else 0
    with freeing_shuffles(spark):
        all_users = Lookup.build(rows.groupBy("user_id").agg(*size_aggs), "user_id")
        users = all_users.where("degree > 0")
        hub_ids = _hubs(entries, users.rows, list_size, min_common - 1, hub_capacity)
        is_hub = is_in("user_id", hub_ids)
        user_items = rows.select(
            "user_id", "item_id", *aliased_columns(asks="value IS NULL")
        )
        user_items = attach(
            user_items, users.select("degree"), how="inner", n_rows=n_rows
        )
        item_stats = user_items.groupBy("item_id").agg(
            *aliased_columns(
                n_users="count_if(NOT asks)",
                wanted="true" if asked is None else "bool_or(asks)",
                n_terms=f"sum(IF({is_hub}, 0, degree))",
            )
        )
        items = Lookup.build(
            item_stats.where(f"wanted AND n_users >= {min_common}"), "item_id"
        )
    if len(hub_ids) < min_common:
        index_hubs, expand_queries = None, False

    n_terms = (
        items.rows.where(f"n_terms <= {budget}").selectExpr("sum(n_terms)").first()[0]
    )
    n_tiles = _n_tiles(users.rows.where(f"NOT {is_hub}"), n_terms or 0, budget)
    items, waves = _plan_waves(
        items.select(n_parts=f"ceil(n_terms / {budget})"), n_tiles
    )

    # Nearly all users have exactly one list, so only the exceptions need to be joined.
    irregular_users = Lookup.build(
        all_users.rows.where("n_lists > 1 OR degree = 0"), "user_id"
    )
    tile_expr = f"""CASE
        WHEN n_parts <= 1 THEN first_tile
        WHEN n_parts > 1 AND value IS NOT NULL THEN first_tile + pmod(hash(user_id), n_parts)
        ELSE {_NO_TILE}
    END"""
    tiled_entries = (
        attach(rows, irregular_users, items, n_rows=n_rows)
        .where("degree IS DISTINCT FROM 0")
        .select(
            *rows.columns,
            *aliased_columns(n_lists="coalesce(n_lists, 1)", tile=f"int({tile_expr})"),
        )
    )

    schema = StructType.fromDDL(
        f"is_split boolean, {_PAIR_SCHEMA}, {extra_fields}".rstrip(", ")
    )
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_table(
        batches: Iterator[Mapping[str, np.ndarray]], is_split: bool
    ) -> pa.Table:
        tables = [arrow_schema.empty_table()]
        for columns in batches:
            length = len(columns["item_x"])
            flagged_columns = {"is_split": np.full(length, is_split), **columns}
            arrays = {
                name: flagged_columns.get(name, pa.nulls(length))
                for name in arrow_schema.names
            }
            tables.append(pa.table(arrays).cast(arrow_schema))
        return pa.concat_tables(tables).combine_chunks()

    def reduce_tile(lists: pa.Table) -> pa.Table:
        tile = Tile(lists, hub_ids)
        batches = tile.pairs(budget, min_common, index_hubs, expand_queries)
        return to_arrow_table(
            (reducer(tile, pairs) for pairs in batches), is_split=False
        )

    def compute_partial_sums(lists: pa.Table) -> pa.Table:
        tile = Tile(lists, hub_ids=[])
        return to_arrow_table(map(tile.named_pairs, tile.pairs(budget)), is_split=True)

    fields = [name for name in entries.columns if name != "user_id"]

    def process_wave(lists: DataFrame, wave_index: int) -> DataFrame:
        tiles = waves[wave_index]
        n_tasks = min(len(tiles), _MAX_TASKS)
        partitioned = _replicate_lists_to_tiles(
            lists, tiles, fields, may_pair
        ).repartitionById(n_tasks, "tile")
        if tiles.start < n_tiles:
            return partitioned.groupBy("tile").applyInArrow(reduce_tile, schema)
        # A tile emits each pair once, so map-side aggregation has nothing to combine.
        return (
            partitioned.groupBy("tile")
            .applyInArrow(compute_partial_sums, schema)
            .repartition(n_tasks, "item_x", "item_y")
            .groupBy(*(name for name in schema.names if name not in _SUM_COLUMNS))
            .agg(*aliased_columns(**{name: f"sum({name})" for name in _SUM_COLUMNS}))
            .where(f"n_common >= {min_common}")
            .select(*schema.names)
        )

    lists = _build_user_lists(
        tiled_entries, listed, fields, compute_task_count(spark, n_rows)
    )
    results = stage_in_waves(lists, process_wave, len(waves))
    reduced = results.where("NOT is_split").drop("is_split")
    if waves[-1].stop == n_tiles:
        return PairReductionResult(reduced, None)
    return PairReductionResult(
        reduced, results.where("is_split").select("item_x", "item_y", *_SUM_COLUMNS)
    )


def select_pairs(
    entries: DataFrame,
    min_common: int,
    selector: Callable[[Tile, pd.DataFrame], pd.DataFrame],
    list_size: int = MAX_LIST_SIZE,
    listed: str = "true",
    index_hubs: HubIndexBuilder | None = None,
    may_pair: str | None = None,
) -> DataFrame:
    """Return the pairs kept by ``selector``, plus all pairs of split items. See ``reduce_pairs``."""

    def apply_selector(tile: Tile, pairs: pd.DataFrame) -> dict[str, np.ndarray]:
        return tile.named_pairs(selector(tile, pairs))

    options = {"list_size": list_size, "listed": listed, "may_pair": may_pair}
    result = reduce_pairs(
        entries, min_common, apply_selector, index_hubs=index_hubs, **options
    )
    if result.split_pairs is None:
        return result.reduced
    return result.reduced.unionByName(result.split_pairs)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        stops - lengths.cumsum(), lengths
    )


def _hubs(
    entries: DataFrame,
    users: DataFrame,
    list_size: int,
    n_most_active: int,
    capacity: int,
) -> list[int]:
    """Return the ids of the hub users.

    Hubs are the top ``n_most_active`` users with long lists, plus as many dominant or broad users as
    fit in ``capacity``. Broad users are included only if they generate more pairs than an all-pairs
    item comparison would.
    """
    heavy_users = users.where(f"degree > {list_size}")
    heavy_users = top_k(
        heavy_users,
        ("-degree", "user_id"),
        max(n_most_active, _DOMINANT_ITEM_FACTOR, capacity // MAX_LIST_SIZE),
    ).collect()
    ids = [user.user_id for user in heavy_users]
    degrees = [user.degree for user in heavy_users]
    if len(ids) <= n_most_active or not capacity:
        return ids[:n_most_active]
    n_pairs = users.selectExpr("sum(pow(degree, 2))").first()[0]
    n_items = entries.selectExpr("approx_count_distinct(item_id)").first()[0]
    eligible_degrees = [
        degree for degree, load in zip(degrees, accumulate(degrees)) if load <= capacity
    ]
    n_dominant = sum(
        _DOMINANT_ITEM_FACTOR * degree**2 >= n_pairs for degree in eligible_degrees
    )
    broad_degrees = [
        degree
        for degree in eligible_degrees[: capacity // n_items]
        if _BROAD_ITEM_FACTOR * degree >= n_items
    ]
    n_broad = (
        len(broad_degrees)
        if sum(degree**2 for degree in broad_degrees) >= n_items**2
        else 0
    )
    return ids[: max(n_most_active, n_dominant, n_broad)]


def _n_tiles(users: DataFrame, n_terms: int, budget: int) -> int:
    """Return the fewest tiles for ``n_terms`` terms that keep per-tile input and work within budget.

    A user's list is replicated to the tile of each of its items, but at most once per tile, so fewer
    tiles mean fewer replicas of long lists.
    """
    size_aggs = aliased_columns(n_entries="sum(degree)", n_terms="sum(pow(degree, 2))")
    degree_buckets = (
        users.groupBy(*aliased_columns(magnitude="int(log2(degree))"))
        .agg(*size_aggs)
        .collect()
    )
    term_fraction = n_terms / max(
        sum(bucket.n_terms for bucket in degree_buckets), n_terms, 1
    )
    n_tiles = users.sparkSession.sparkContext.defaultParallelism
    while (
        sum(
            min(bucket.n_entries, term_fraction * bucket.n_terms / n_tiles)
            for bucket in degree_buckets
        )
        > budget
        or n_terms / n_tiles > _ROUNDS_PER_TILE * budget
    ):
        n_tiles *= 2
    return n_tiles


def _plan_waves(items: Lookup, n_tiles: int) -> tuple[Lookup, list[range]]:
    """Assign each item its ``first_tile`` and group the tiles into waves.

    Unsplit items share the first ``n_tiles`` tiles. Each split item then gets ``n_parts`` dedicated
    tiles, which never span a wave boundary. There are fewer split items than tiles, so they are safe
    to collect to the driver.
    """
    spark = items.rows.sparkSession
    split_items = sorted(items.rows.where("n_parts > 1").collect())
    tile_offsets = list(
        accumulate((item.n_parts for item in split_items), initial=n_tiles)
    )
    wave_size = max(
        _TILES_PER_CORE * spark.sparkContext.defaultParallelism,
        tile_offsets[-1] // _MAX_WAVES,
    )
    n_waves = max(n_tiles // wave_size, 1)
    wave_starts = [wave_index * n_tiles // n_waves for wave_index in range(n_waves)]
    for start, stop in pairwise(tile_offsets):
        if start == n_tiles or stop - wave_starts[-1] > wave_size:
            wave_starts.append(start)

    rows = items.rows
    first_tile = f"pmod(xxhash64(item_id), {n_tiles})"
    if split_items:
        dedicated_tiles = pa.table(
            {
                "item_id": [item.item_id for item in split_items],
                "own_tile": tile_offsets[:-1],
            }
        )
        rows = rows.join(
            F.broadcast(spark.createDataFrame(dedicated_tiles)), "item_id", "left"
        )
        first_tile = f"coalesce(own_tile, {first_tile})"
    tile_assignments = replace(items, rows=rows).select(
        "n_parts", first_tile=first_tile
    )
    return tile_assignments, [
        range(*bounds) for bounds in pairwise([*wave_starts, tile_offsets[-1]])
    ]


def _build_user_lists(
    tiled_entries: DataFrame, listed: str, fields: Sequence[str], n_tasks: int
) -> DataFrame:
    """Build one row per list: ``entries`` and ``unlisted`` sorted by tile, and all its user's ``tiles``."""
    fields = ["tile", *fields]

    def collect_sorted(condition: str) -> str:
        return f"sort_array(collect_list(IF({condition}, struct({', '.join(fields)}), NULL)))"

    bucketed = tiled_entries.select(
        "*", *aliased_columns(list_no="pmod(hash(item_id), n_lists)")
    )
    unlisted = f"({listed}) IS NOT TRUE AND tile <> {_NO_TILE}"
    lists = (
        bucketed.repartition(n_tasks, "user_id", "list_no")
        .groupBy("user_id", "list_no", "n_lists")
        .agg(
            *aliased_columns(
                entries=collect_sorted(listed), unlisted=collect_sorted(unlisted)
            )
        )
    )
    multi_list_users = (
        tiled_entries.where("n_lists > 1")
        .groupBy("user_id")
        .agg(*aliased_columns(tiles="collect_set(tile)"))
    )
    return lists.join(
        Lookup.build(multi_list_users, "user_id").hinted(), "user_id", "left"
    ).select(
        "user_id",
        "n_lists",
        *aliased_columns(
            entries=_to_struct_of_arrays("entries", fields),
            unlisted=_to_struct_of_arrays("unlisted", fields),
        ),
        *aliased_columns(
            tiles="coalesce(tiles, array_distinct(concat(entries.tile, unlisted.tile)))"
        ),
    )


def _replicate_lists_to_tiles(
    lists: DataFrame, tiles: range, fields: Sequence[str], may_pair: str | None
) -> DataFrame:
    """Replicate each list to the ``tiles`` that need it, adding its ``own`` entries for each tile."""

    def slice_for_tile(entries: str, field: str) -> str:
        start = f"greatest(int(array_position({entries}.tile, tile)), 1)"
        length = f"size({entries}.tile) - size(array_remove({entries}.tile, tile))"
        return f"slice({entries}.{field}, {start}, {length})"

    own_fields = (
        f"concat({slice_for_tile('entries', f)}, {slice_for_tile('unlisted', f)}) AS {f}"
        for f in fields
    )
    list_columns = aliased_columns(
        own=f"struct({', '.join(own_fields)})",
        entries=_to_struct_of_arrays("entries", fields),
    )
    replicas = (
        lists.select("*", *aliased_columns(tile="explode(tiles)"))
        .where(f"tile BETWEEN {tiles[0]} AND {tiles[-1]}")
        .select("tile", "user_id", "n_lists", *list_columns)
    )
    if not may_pair:
        return replicas.drop("n_lists")
    zipped = aliased_columns(
        own=_to_array_of_structs("own", fields),
        entries=_to_array_of_structs("entries", fields),
    )
    # Skip pruning for users with multiple lists, since no single list has all their items in the tile.
    candidates = (
        f"IF(n_lists > 1, entries, filter(entries, y -> exists(own, x -> {may_pair})))"
    )
    # Wrap the expression in a generator so that the filter below does not evaluate it again.
    pruned = aliased_columns(entries=f"explode(array({candidates}))")
    unzipped = aliased_columns(
        own=_to_struct_of_arrays("own", fields),
        entries=_to_struct_of_arrays("entries", fields),
    )
    return (
        replicas.select("tile", "user_id", "n_lists", *zipped)
        .select("tile", "user_id", "n_lists", "own", *pruned)
        .where("size(entries) > 0 OR n_lists > 1")
        .select("tile", "user_id", *unzipped)
    )


def _to_array_of_structs(entries: str, fields: Sequence[str]) -> str:
    """Return SQL for an array of structs, the inverse of ``_to_struct_of_arrays``."""
    return f"arrays_zip({', '.join(f'{entries}.{field}' for field in fields)})"


def _to_struct_of_arrays(entries: str, fields: Sequence[str]) -> str:
    """Return SQL for a struct of arrays, which has half the shuffle size of an array of structs."""
    return f"struct({', '.join(f'{entries}.{field} AS {field}' for field in fields)})"


def _flatten_lists(lists: pa.ChunkedArray, user_indices: np.ndarray) -> pd.DataFrame:
    columns = dict(zip(lists.type.names, lists.flatten()))
    entry_users = np.repeat(
        user_indices, pc.list_value_length(columns["item_id"]).to_numpy()
    )
    flat_columns = {
        name: pc.list_flatten(column).to_numpy() for name, column in columns.items()
    }
    return pd.DataFrame({"user": entry_users, **flat_columns})


def _compute_pair_terms(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Return each common user's contribution to the pair sums, given their values ``x`` and ``y``."""
    return [np.ones(len(x)), x * y, x * x, y * y]
