"""Algorithms on the bipartite user-item graph of ratings."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns
from halfstar.operators.connected import label_connected_components
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ratings import aggregate_by_user_and_item
from halfstar.session import ROWS_PER_TASK
from halfstar.sources.scratch import stage

_SIDES = ("user_id", "item_id")

# Removing at most this many nodes in an iteration may signal slow convergence, e.g. along a chain.
_THIN_FRONT = 1000


def extract_dense_core(
    ratings: DataFrame, min_items: int = 5, min_users: int = 5
) -> DataFrame:
    """Return the ratings in the k-core, the largest subgraph that meets both minimum degrees.

    Distinct neighbors are counted once and tracked as ``slack``, a node's degree minus its minimum.
    Each iteration drops the nodes with negative slack and subtracts only their edges. When there
    are few such nodes, the partitions containing them are first pruned to a fixed point, so a chain
    takes one iteration per partition rather than one per edge.
    """
    partition_expr = (
        f"monotonically_increasing_id() DIV {ROWS_PER_TASK.of(ratings.sparkSession)}"
    )
    partitioned = ratings.select(*_SIDES).distinct().repartitionByRange(*_SIDES)
    edges = stage(
        partitioned.sortWithinPartitions(*_SIDES).select(
            "*", *aliased_columns(part=partition_expr)
        )
    )
    slack = f"degree - IF(user_id IS NULL, {int(min_users)}, {int(min_items)})"
    nodes = Lookup.build(
        aggregate_by_user_and_item(edges, degree="count(*)").select(
            *_SIDES, *aliased_columns(slack=slack)
        )
    )
    while (
        low_degree_nodes := Lookup.measure(
            nodes.rows.where("slack < 0").select(*_SIDES)
        )
    ).n_rows:
        if low_degree_nodes.n_rows <= _THIN_FRONT:
            low_degree_nodes = _cascade_removals(low_degree_nodes, edges, nodes)
        nodes = _without(low_degree_nodes, edges, nodes)
    return attach(
        ratings, *(nodes.on(side).select() for side in _SIDES), how="left_semi"
    )


def _get_incident_edges(dropped: Lookup, links: DataFrame) -> DataFrame:
    drop_flags = (
        dropped.on(side).select(**{f"{side}_goes": "true"}) for side in _SIDES
    )
    return attach(links, *drop_flags).where("user_id_goes OR item_id_goes")


def _without(dropped: Lookup, links: DataFrame, members: Lookup) -> Lookup:
    """Return the remaining nodes, decrementing their slack for each edge to a dropped node."""
    slack_deltas = aggregate_by_user_and_item(
        _get_incident_edges(dropped, links), slack="-count(*)"
    )
    changes = (
        members.rows.selectExpr("*", "true AS stays")
        .unionByName(
            dropped.rows.selectExpr("*", "false AS stays"), allowMissingColumns=True
        )
        .unionByName(slack_deltas, allowMissingColumns=True)
    )
    merged = changes.groupBy(*_SIDES).agg(
        *aliased_columns(slack="sum(slack)", stays="bool_and(stays)")
    )
    return Lookup.build(merged.where("stays").drop("stays"))


def _cascade_removals(
    low_degree_nodes: Lookup, links: DataFrame, members: Lookup
) -> Lookup:
    """Return ``low_degree_nodes`` plus all nodes removed by pruning each affected partition."""
    affected_partitions = Lookup.build(
        _get_incident_edges(low_degree_nodes, links).select("part").distinct(), "part"
    )
    slack_lookups = (
        members.on(side).select(**{f"{side}_slack": "slack"}) for side in _SIDES
    )
    local_edges = attach(
        links.join(affected_partitions.hinted(), "part", "left_semi"),
        *slack_lookups,
        how="inner",
    )
    pruned_nodes = local_edges.groupBy("part").applyInArrow(
        _prune_low_degree_nodes, "user_id bigint, item_id bigint"
    )
    return Lookup.build(pruned_nodes.unionByName(low_degree_nodes.rows).distinct())


def _prune_low_degree_nodes(links: pa.Table) -> pa.Table:
    (user_codes, users), (item_codes, items) = (
        pd.factorize(links[side].to_numpy()) for side in _SIDES
    )
    endpoints = np.concatenate([user_codes, item_codes + len(users)])
    slack = np.empty(len(users) + len(items), np.int64)
    slack[endpoints] = np.concatenate(
        [links[f"{side}_slack"].to_numpy() for side in _SIDES]
    )
    adjacency = np.roll(endpoints, links.num_rows)[np.argsort(endpoints)]
    offsets = np.append(0, np.bincount(endpoints).cumsum())

    worklist = np.flatnonzero(slack < 0).tolist()
    while worklist:
        node = worklist.pop()
        neighbors = adjacency[offsets[node] : offsets[node + 1]]
        slack[neighbors] -= 1
        worklist += neighbors[slack[neighbors] == -1].tolist()

    pruned_nodes = np.flatnonzero(slack < 0)
    ids = np.concatenate([users, items])[pruned_nodes]
    is_item = pruned_nodes >= len(users)
    return pa.table(
        [pa.array(ids, mask=is_item), pa.array(ids, mask=~is_item)], names=_SIDES
    )


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return ``(kind, id, component, n_users, n_items)`` for every user and item.

    A component is identified by its smallest user id. Each user is first contracted into one of
    their items, which leaves an item-only graph.
    """
    by_user = ratings.groupBy("user_id").agg(*aliased_columns(anchor="min(item_id)"))
    user_anchors = Lookup.build(by_user, "user_id")
    edges = stage(
        attach(ratings, user_anchors)
        .selectExpr("item_id AS a", "anchor AS b")
        .distinct()
    )
    item_labels = label_connected_components(edges)

    user_labels = attach(
        user_anchors.rows.selectExpr("user_id AS id", "anchor AS node"), item_labels
    )
    nodes = user_labels.selectExpr("'user' AS kind", "id", "label").unionByName(
        item_labels.rows.selectExpr("'item' AS kind", "node AS id", "label")
    )
    summary = nodes.groupBy("label").agg(
        *aliased_columns(
            component="min(IF(kind = 'user', id, NULL))",
            n_users="count_if(kind = 'user')",
            n_items="count_if(kind = 'item')",
        )
    )
    return attach(nodes, Lookup.build(summary, "label")).drop("label")
