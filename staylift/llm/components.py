"""Distributed connected components for graphs of any size.

Each iteration has two steps, following Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Each task contracts its partition's edges into stars, and then every edge is
redirected to the parent of its root. Edges are partitioned by leaf node, so the edges of a
high-degree node are never concentrated in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylift.operators.relational import aggregate
from staylift.operators.skew import salted_join
from staylift.sources.scratch import Materializer

EDGE_SCHEMA = "node BIGINT, root BIGINT"


def connected_components(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``links`` is an edge list with two integer columns. Edges with a null endpoint are ignored.
    """
    edges = links.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    )
    edges = edges.mapInArrow(_contract_to_stars, EDGE_SCHEMA)
    while True:
        edges = materialize(
            edges.repartition("node").mapInArrow(_contract_to_stars, EDGE_SCHEMA)
        )
        endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (node, root)")
        parents = materialize(
            aggregate(
                endpoints,
                ["node"],
                "min(root) AS parent",
                "min(root) = max(root) AND count(root) = count(*) AS settled",
            ).filter("parent IS NOT NULL")
        )
        if parents.filter("NOT settled").isEmpty():
            return parents.selectExpr("node", "parent AS root")
        with_parents = salted_join(
            edges, parents.selectExpr("node AS root", "parent"), "root"
        )
        edges = with_parents.selectExpr("node", "coalesce(parent, root) AS root")


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``0..n_nodes-1`` with the smallest node in its connected component."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return parent


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.column_stack(batch.columns) for batch in batches]:
        ids, edges = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = ids[label_components(len(ids), *edges.reshape(-1, 2).T)]
        yield pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})
