"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from sendledger.operators.joins import join_lookup
from sendledger.shipping import ship_package
from sendledger.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected ``(a, b)`` edges with its component's ``leader``.

    Node IDs are longs. Each iteration hash-partitions the edges evenly, regardless of node degree,
    and merges every node into the lowest-hash node it is connected to within any partition. This
    shrinks each component by a constant factor on average, so the number of iterations is
    logarithmic even for a long chain, and each processes less data than the previous one.
    """
    ship_package(edges.sparkSession)
    mappings: list[DataFrame] = []
    while True:
        edges = materialize(_normalize_edges(edges))
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        mappings.append(
            materialize(
                _choose_representatives(edges, num_partitions, seed=len(mappings))
            )
        )
        if num_partitions == 1:
            break
        edges = _contract_edges(edges, mappings[-1])

    # Compose the mappings in reverse order to resolve each node's final representative.
    representatives = mappings.pop()
    for mapping in reversed(mappings):
        resolved_df = representatives.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        representatives = materialize(
            join_lookup(
                mapping, resolved_df, ["leader"], "left", spread_by=["node"]
            ).select("node", coalesce("final", "leader").alias("leader"))
        )
    return representatives


def label_local_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    hashes = {f"draw_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    return (
        edges.withColumns(
            {"part": pmod(xxhash64("a", "b"), lit(num_partitions)), **hashes}
        )
        .groupBy("part")
        .applyInArrow(
            _find_partition_representatives, "node long, leader long, draw long"
        )
        .groupBy("node")
        .agg(min_by("leader", "draw").alias("leader"))
    )


def _find_partition_representatives(edges: pa.Table) -> pa.Table:
    # Hashing a long is one-to-one, so the hash uniquely identifies the node.
    hashes, first_indices, endpoint_indices = np.unique(
        np.concatenate([edges["draw_a"], edges["draw_b"]]),
        return_index=True,
        return_inverse=True,
    )
    nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
    roots = label_local_components(*np.split(endpoint_indices, 2), len(nodes))
    return pa.table({"node": nodes, "leader": nodes[roots], "draw": hashes[roots]})


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    edges = edges.withColumn("edge_hash", xxhash64("a", "b"))
    for endpoint in "ab":
        lookup_df = representatives.withColumnRenamed("node", endpoint)
        edges = join_lookup(edges, lookup_df, [endpoint], spread_by=["edge_hash"])
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
