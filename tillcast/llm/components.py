"""Connected components of a graph of document ids.

Rounds of large-star and small-star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
alternate with edge contraction within each partition, which eliminates most of the rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from tillcast.operators.joins import join_lookup
from tillcast.session import Stager

_EDGES_SCHEMA = "node long, parent long"


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[roots]
    yield pa.record_batch(
        [nodes[is_child], nodes[roots][is_child]], names=["node", "parent"]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, as_child, as_parent)"
    )
    return (
        roles.groupBy("node")
        .agg(expr("sum(as_child) + max(as_parent) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    min_grandparents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    joined = join_lookup(edges, min_grandparents, ["parent"], ["node"], "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(
        F.min("parent").alias("lowest"), count("*").alias("parents")
    )
    joined = join_lookup(edges, min_parents, ["node"], ["parent"], fact_count="parents")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def connected_components(
    pairs: DataFrame, keep: Stager, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each linked `doc_id` to its `component_id`, the smallest reachable id. Component roots are omitted.

    `pairs` has two id columns. Edges are undirected and may be duplicated.
    """
    oriented = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    )
    edges = keep(oriented.filter("node > parent"))
    while True:
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        edges = keep(
            edges.repartition(n_partitions).mapInArrow(
                _contract_local_edges, _EDGES_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges.toDF("doc_id", "component_id")
        edges = keep(_small_star(keep(_large_star(edges))))
