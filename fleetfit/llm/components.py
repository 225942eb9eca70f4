"""Connected components of a graph whose edges need not fit on a single machine.

Each edge is a row with a ``node`` and a smaller ``root``. Tasks contract bounded batches of edges
into stars, and large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) merge stars across tasks. Each step is a min aggregation and a join, so even a
high-degree node's edges are never collected in one task. Neither side of a join is broadcast.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import StrategyThreshold, materialize

EDGE_SCHEMA = "node long, root long"
MAX_EDGES_PER_TASK = StrategyThreshold("spark.fleetfit.taskLinks", 500_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    max_edges = MAX_EDGES_PER_TASK.of(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            (np.stack([batch["node"], batch["root"]]) for batch in batches), max_edges
        )

    while True:
        edges = materialize(edges)
        n_partitions = edges.count() // max_edges + 1
        edges = materialize(
            edges.repartition(n_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def contract_edges(
    edge_batches: Iterable[np.ndarray], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract (2, n) edge arrays into equivalent stars, about ``max_edges`` edges at a time."""
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        if edges.size:
            buffer.append(edges)
            n_buffered += edges.shape[1]
        if n_buffered >= max_edges:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, edges = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
    roots = nodes[parent]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = skew_join(edges, min_neighbours.hint("merge"), ["root"])
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    edge_exprs = ["if(root = smallest, node, root) AS node", "smallest AS root"]
    return (
        skew_join(edges, min_neighbours.hint("merge"), ["node"], "inner")
        .selectExpr(*edge_exprs)
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, leaf)")
    is_invalid_leaf = expr("bool_or(leaf) AND count(*) > 1").alias("tangled")
    return endpoints.groupBy("id").agg(is_invalid_leaf).where("tangled").count() == 0
