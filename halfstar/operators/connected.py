"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import ROWS_PER_TASK


def label_connected_components(edges: DataFrame) -> Lookup:
    """Return ``(node, label)`` with one label per component of the materialized edges ``(a, b)``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the node
    with the smallest hash among itself and its neighbours. Each iteration shrinks any graph,
    including long chains, by a constant factor. Once the remaining edges fit in one task, that task
    labels them locally. Labels are then propagated back through the mappings in reverse order.
    """
    mappings = []
    for iteration in count():
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        min_hash_node = f"IF(xxhash64({iteration}, other) < xxhash64({iteration}, node), other, node)"
        representatives = (
            symmetric_edges.select("node", *aliased_columns(choice=min_hash_node))
            .groupBy("node")
            .agg(
                *aliased_columns(label=f"min_by(choice, xxhash64({iteration}, choice))")
            )
        )
        mappings.append(Lookup.build(representatives, "node"))
        endpoint_lookups = (
            mappings[-1].renamed(node=endpoint, label=f"new_{endpoint}")
            for endpoint in ("a", "b")
        )
        contracted = attach(edges, *endpoint_lookups).selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        remaining = Lookup.build(contracted.where("a <> b").distinct())
        edges = remaining.rows
        if remaining.n_rows <= ROWS_PER_TASK.of(edges.sparkSession):
            break
    if remaining.n_rows:
        local_labels = edges.coalesce(1).mapInArrow(
            _label_components_locally, "node bigint, label bigint"
        )
        mappings.append(Lookup.build(local_labels, "node"))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = attach(mapping.rows, labels.renamed(label="later", node="label"))
        resolved = joined.selectExpr("node", "coalesce(later, label) AS label")
        labels = Lookup.build(resolved, "node")
    return labels


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes - 1``."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = find_component_roots(len(nodes), *endpoints.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
